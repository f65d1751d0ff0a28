"""The warehouse's tables as compositions of operators (DataFrame in, DataFrame out)."""
