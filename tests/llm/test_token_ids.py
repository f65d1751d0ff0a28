import functools
import os
from unittest.mock import Mock

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from finlake.llm.token_ids import ChunkEncoder, encoder

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json")]


def encoded(own, texts):
    ids, bounds = own.encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]


load = functools.cache(Tokenizer.from_file)


def whole(path, texts):
    return [e.ids for e in load(path).encode_batch(texts, add_special_tokens=False)]


def test_plain_words_go_straight_to_the_model():
    texts = ["Plain words, été ÜBER\nlines! and $$$ costs$$$", "words again"]
    for path in FILES:
        own = ChunkEncoder(path)
        own._tokenizer = Mock(wraps=own._tokenizer)
        assert encoded(own, texts) == whole(path, texts)
        calls = own._tokenizer.encode_batch_fast.call_args_list
        assert not [chunk for call in calls for chunk in call.args[0] if any(map(str.isalpha, chunk))]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(alphabet="aZÉßÿµ1!$-_'\"/s \n\r\x85　́", max_size=20), min_size=1, max_size=20))
def test_words_beside_marks_and_line_breaks(texts):
    for path in FILES:
        assert encoded(encoder(path), texts) == whole(path, texts)
