import pyarrow as pa
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from shelflife.llm import dictionaries
from shelflife.llm.dictionaries import (
    DICTIONARY_BYTES,
    COMPRESSION_LEVEL,
    train_dictionaries,
)
from tests.llm.corpora import prose

EXAMPLES_SCHEMA = "part int, text string"


def byte_ngrams(text: bytes) -> list[bytes]:
    return [text[i : i + 8] for i in range(max(len(text) - 7, bool(text)))]


def compressed_size(dictionary: bytes, texts: list[bytes]) -> int:
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(dictionary)
    )
    return sum(len(compressor.compress(text)) for text in texts)


@given(
    st.lists(st.sampled_from([0, 1, 7, 8, 199, 200, 201, 393, 394, 900]), max_size=6)
)
def test_each_ngram_belongs_to_exactly_one_segment(lengths):
    texts = [prose(300, part).encode()[:length] for part, length in enumerate(lengths)]
    batch = pa.record_batch(
        {"part": range(len(texts)), "text": pa.array(texts, pa.binary())}
    )
    actual = [
        (part, ngram)
        for parts, segments in dictionaries._iter_segments([batch])
        for part, segment in zip(parts, segments.to_pylist())
        for ngram in byte_ngrams(segment)
    ]
    assert actual == [
        (part, ngram) for part, text in enumerate(texts) for ngram in byte_ngrams(text)
    ]


def test_dictionary_is_independent_of_partitioning_and_comparable_to_zstd(spark):
    texts = [
        *(prose(300, n) for n in range(300)),
        prose(30_000, 300),
        *[prose(50, 301)] * 100,
    ]
    examples_df = spark.createDataFrame([(0, text) for text in texts], EXAMPLES_SCHEMA)
    [dictionary] = train_dictionaries(examples_df.repartition(1), [[0]])
    assert train_dictionaries(examples_df.repartition(5), [[0]]) == [dictionary]
    baseline = zstandard.train_dictionary(
        DICTIONARY_BYTES,
        [text.encode() for text in texts],
        k=200,
        d=8,
        level=COMPRESSION_LEVEL,
    )
    held_out = [prose(150, n).encode() for n in range(1000, 1100)]
    assert compressed_size(dictionary, held_out) <= 1.02 * compressed_size(
        baseline.as_bytes(), held_out
    )


def test_handles_parts_with_little_or_no_text(spark):
    examples_df = spark.createDataFrame(
        [(0, ""), (1, "ka"), (1, "ka")], EXAMPLES_SCHEMA
    )
    assert train_dictionaries(examples_df, [[0], [1], [2], [0, 1]]) == [
        b"",
        b"ka",
        b"",
        b"ka",
    ]
