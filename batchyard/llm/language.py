"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of plain text in that language. A document has
the longest matches in the dictionary of its own language, so it compresses best with that one.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.llm.tasks import annotate, annotate_rows, to_utf8_bytes
from batchyard.runtime.small_tables import collect_bounded, create_local_df

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 500
MIN_MARGIN = 0.02
EXCERPT_BYTES = 256
# With larger chunks, a text would match itself more than any dictionary.
CHUNK_BYTES = 2048
COMPRESSION_LEVEL = 5
# Saving this many bytes makes one language e times more likely than another.
BYTES_PER_NAT = 1.0

# A block that barely shrinks is stored uncompressed, which would make short texts tie across all
# languages. Padding both ends makes every block worth compressing.
_PADDING = bytes(64)
_ASCII_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


def _words(text: bytes) -> bytes:
    """Normalize text to space-delimited lowercase words, or empty bytes if it has no letters."""
    decoded = text.decode(errors="replace")
    if not any(map(str.isalpha, decoded)):
        return b""
    normalized = unicodedata.normalize("NFC", decoded).lower().encode()
    return b" %b " % b" ".join(normalized.translate(_ASCII_LETTERS_ONLY).split())


def _extract_excerpt(text: bytes) -> tuple[bytes]:
    """Return the middle of a text, which is less likely to be boilerplate than its ends."""
    words = _words(text)
    start = max(0, len(words) - EXCERPT_BYTES) // 2
    return (words[start : start + EXCERPT_BYTES],)


def _build_compressor(dict_content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=len(dict_content),
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content.rjust(EXCERPT_BYTES), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    dict_content: bytes, chunked_texts: Sequence[list[bytes]]
) -> Iterator[int]:
    compress = _build_compressor(dict_content).compress
    overhead = len(compress(_PADDING + _PADDING))
    for chunks in chunked_texts:
        yield sum(len(compress(chunk)) - overhead for chunk in chunks)


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with one compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, sample_per_language: int = 512
    ) -> LanguageModel:
        """Fit a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

        Each dictionary holds one excerpt from each of up to ``sample_per_language`` documents.
        These are hash-sampled from the whole table, so the model does not depend on row order.
        Duplicates count once. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
        """
        require_positive(sample_per_language=sample_per_language)
        valid_docs = labelled_docs.select(
            "doc_id", "text", F.col("lang").cast("string").alias("lang")
        )
        valid_docs = valid_docs.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        counts = collect_bounded(
            valid_docs.groupBy("lang").count(), MAX_LANGUAGES, "languages"
        )
        # Oversample so that enough excerpts remain after deduplication.
        strides = [
            (lang, max(1, row_count // (4 * sample_per_language)))
            for lang, row_count in counts
        ]
        strides = create_local_df(
            labelled_docs.sparkSession, strides, "lang string, stride bigint"
        )
        candidates = valid_docs.join(F.broadcast(strides), "lang").filter(
            F.pmod(F.xxhash64("doc_id", "text"), F.col("stride")) == 0
        )
        hash_window = Window.partitionBy("lang").orderBy(
            F.xxhash64("excerpt"), "excerpt"
        )
        sample = (
            annotate_rows(
                candidates, [to_utf8_bytes()], "excerpt binary", _extract_excerpt
            )
            .select("lang", "excerpt")
            .distinct()
            .withColumn("place", F.row_number().over(hash_window))
            .filter(F.col("place") <= sample_per_language)
        )
        excerpts: dict[str, list[bytes]] = {}
        for lang, _, excerpt in sorted(
            sample.select("lang", "place", "excerpt").collect()
        ):
            excerpts.setdefault(lang, []).append(excerpt)
        return cls({lang: b"".join(parts) for lang, parts in excerpts.items()})

    @classmethod
    def from_table(cls, table: DataFrame) -> LanguageModel:
        """Load a model from ``to_table`` output. Tables with disjoint languages may be unioned."""
        rows = collect_bounded(
            table.select("lang", "dictionary"), MAX_LANGUAGES, "languages"
        )
        dictionaries = {lang: bytes(content) for lang, content in rows}
        if len(dictionaries) < len(rows):
            raise ValueError("a language has more than one dictionary")
        return cls(dictionaries)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one ``dictionary`` per ``lang``, for reuse on other corpora."""
        rows = sorted(self.dictionaries.items())
        return create_local_df(spark, rows, "lang string, dictionary binary")

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``margin`` and ``rejected``, computed on the full text.

        ``lang_pred`` is the language that compresses the text best, with ties broken by name.
        ``score`` is that language's normalized likelihood. ``margin`` is the relative reduction in
        compressed size over the runner-up, or 1 if there is no other language. A text is
        ``rejected`` if its margin is below ``min_margin``; ``lang_pred`` is then only a best guess.

        If the text is null or has no letters, or the model has no languages, the prediction is
        ``und`` with a score and margin of 0, and is rejected.
        """
        languages = sorted(self.dictionaries)
        dict_contents = [self.dictionaries[lang] for lang in languages]

        def predict_language(
            chunks: list[bytes], *sizes: int
        ) -> tuple[str, float, float, bool]:
            if not chunks or not sizes:
                return UNDETERMINED_LANGUAGE, 0.0, 0.0, True
            best, *others = sorted(sizes)
            margin = min(1.0, (others[0] - best) / max(others[0], 1)) if others else 1.0
            score = 1 / sum(math.exp((best - size) / BYTES_PER_NAT) for size in sizes)
            return languages[sizes.index(best)], score, margin, margin < min_margin

        def predict_batch(texts: pa.Array) -> list[tuple]:
            chunked_texts = [
                [
                    _PADDING + words[start : start + CHUNK_BYTES] + _PADDING
                    for start in range(0, len(words), CHUNK_BYTES)
                ]
                for words in map(_words, texts.to_pylist())
            ]
            sizes = [
                list(_compressed_sizes(content, chunked_texts))
                for content in dict_contents
            ]
            return list(zip(*map(predict_language, chunked_texts, *sizes)))

        schema = "lang_pred string, score double, margin double, rejected boolean"
        return annotate(docs, [to_utf8_bytes()], schema, predict_batch)


def identify_languages(docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
    """Identify every document's language with a model fitted on those that have a ``lang``."""
    return LanguageModel.fit(docs).identify(docs, min_margin)
