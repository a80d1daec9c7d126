import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from starmart.llm.arrays import pack, unpack
from starmart.llm.texts import Texts, Words

flat_arrays = arrays(
    st.sampled_from(["?", "u1", "<i4", "<i8", "<u8", "<f4"]), st.integers(0, 9)
)


@settings(deadline=None)
@given(st.lists(flat_arrays | flat_arrays.map(np.sort), max_size=4))
def test_pack_unpack_round_trip_is_bit_exact(input_arrays):
    assert [(a.dtype, a.tobytes()) for a in unpack(pack(*input_arrays))] == [
        (a.dtype, a.tobytes()) for a in input_arrays
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB \n\té"), min_size=1))
def test_words_from_sliced_array_match_python_split(texts):
    words = Words.of(Texts.of(pa.array(texts, pa.string())[1:]).lowered())
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [(text or "").encode().lower().split() for text in texts[1:]]
