"""Generic DataFrame operators; the finance layer binds them to columns."""
