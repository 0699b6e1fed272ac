"""Derive word-level labels for the toxicity tagger from document-level labels.

Toxic words occur mostly in toxic documents, and every toxic document contains some. A cue (a word or stem) is
therefore labelled toxic if its association with toxic documents is statistically significant, or if it best explains
the remaining toxic documents that contain no such word.
"""

import re
from collections.abc import Iterator
from functools import partial
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterlake.functions.expressions import columns
from meterlake.llm.batches import (
    TEXT_BYTES,
    apply_text_udf,
    apply_text_batch_udf,
    map_slices,
)
from meterlake.llm.crf import index_words
from meterlake.llm.frames import store_and_measure

TOKEN = re.compile(r"\w+")

_STEM_LENGTHS = range(3, 9)
_DEDUP_SHINGLE_WORDS = 5
# Rate of non-toxic occurrences for a toxic word, relative to the same rate for an ordinary word.
_NON_TOXIC_USE_RATE = 0.15
# Upper bound on the expected number of ordinary words labelled toxic by chance.
_EXPECTED_FALSE_POSITIVES = 0.1
_MIN_DOCUMENTS = 3
_MIN_EVIDENCE = 5.0


def tokens(text: bytes) -> list[str]:
    return TOKEN.findall(text.decode(errors="replace"))


def cues(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract each word's features (cues): its lowercase form and its prefix stems, such as ``idio*``.

    Returns the source word index of each cue, and the cues.
    """
    lower = pc.utf8_lower(words)
    lengths = pc.utf8_length(lower).to_numpy()
    indices, names = [np.arange(len(lower))], [lower]
    for length in _STEM_LENGTHS:
        indices.append(np.flatnonzero(lengths > length))
        names.append(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(lower.take(indices[-1]), 0, length), "*", ""
            )
        )
    return np.concatenate(indices), pa.concat_arrays(names)


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove near-duplicate documents within each label, since they would inflate the evidence for their words."""
    hashed = sample.withColumn("family", apply_text_udf(_min_shingle_hash, "long"))
    deduplicated = hashed.groupBy("family", "label").agg(
        *columns(doc_id="min(doc_id)", text="min_by(text, doc_id)")
    )
    return deduplicated.drop("family")


def mark_words(sample: DataFrame, max_cues: int) -> DataFrame:
    """Add ``marks``, the spans that match the toxic lexicon, to the sample (``doc_id``, ``text``, ``label``).

    Matches in clean documents are marked non-toxic. The lexicon is selected from the top ``max_cues`` cues by evidence.
    """
    partials = map_slices(
        sample.selectExpr("label", TEXT_BYTES),
        _count_cue_occurrences,
        "cue string, toxic long, clean long",
    )
    counts, metrics = store_and_measure(
        partials.groupBy("cue").agg(*columns(toxic="sum(toxic)", clean="sum(clean)")),
        cues="count(*) + 1",
        clean_share="(coalesce(sum(clean), 0) + 1) / (coalesce(sum(toxic + clean), 0) + 2)",
    )
    # Evidence is the log-likelihood ratio of a cue's occurrences under the toxic and ordinary hypotheses.
    toxic_weight = log(
        (1 - _NON_TOXIC_USE_RATE * metrics["clean_share"])
        / (1 - metrics["clean_share"])
    )
    scored = counts.withColumn(
        "evidence",
        F.col("toxic") * toxic_weight + F.col("clean") * log(_NON_TOXIC_USE_RATE),
    )
    specificity_order = F.col("cue").endswith("*"), -F.length("cue"), "cue"
    ranked = scored.filter(F.col("evidence") >= _MIN_EVIDENCE).orderBy(
        F.desc("evidence"), *specificity_order
    )
    candidates = ranked.take(max_cues)

    cue_counts = apply_text_batch_udf(
        partial(_count_cues_per_text, [row.cue for row in candidates]), "binary"
    )
    rows = sample.filter("label = 1").select(cue_counts).collect()
    matrix = np.frombuffer(b"".join(row[0] for row in rows), np.uint8).reshape(
        len(rows), len(candidates)
    )
    lexicon = list(
        _select_cues(
            candidates,
            matrix,
            toxic_weight,
            log(metrics["cues"] / _EXPECTED_FALSE_POSITIVES),
        )
    )

    matches = apply_text_batch_udf(
        partial(_find_occurrences, lexicon), "array<struct<start: int, end: int>>"
    )
    marks_expr = "transform(marks, mark -> struct(mark.start AS start, mark.end AS end, label = 1 AS toxic))"
    return sample.withColumn("marks", matches).withColumn("marks", F.expr(marks_expr))


def _select_cues(
    candidates: list[Row], counts: np.ndarray, toxic_weight: float, threshold: float
) -> Iterator[str]:
    """Yield whole words that meet the significance threshold, then greedily cover the remaining toxic documents."""
    evidence = np.array([candidate.evidence for candidate in candidates])
    selected = [
        i
        for i, row in enumerate(candidates)
        if row.evidence >= threshold and not row.cue.endswith("*")
    ]
    while candidates:
        yield from (candidates[index].cue for index in selected)
        is_covered = counts[:, selected].any(axis=1)
        evidence -= toxic_weight * counts[is_covered].sum(axis=0)
        counts = counts[~is_covered]
        evidence[np.count_nonzero(counts, axis=0) < _MIN_DOCUMENTS] = 0
        selected = [evidence.round(6).argmax()]
        if evidence[selected[0]] < _MIN_EVIDENCE:
            return


def _distinct_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, plus the word index and text index of each distinct (word, text) pair."""
    word_sets = [set(tokens(text)) for text in texts]
    return *index_words(word_sets), np.repeat(
        np.arange(len(word_sets)), list(map(len, word_sets))
    )


def _count_cue_occurrences(parts: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in parts:
        labels, texts = batch.columns
        vocabulary, word_idx, text_idx = _distinct_words(texts.to_pylist())
        source_idx, names = cues(vocabulary)
        names, word_labels = names.dictionary_encode(), labels.to_numpy()[text_idx]
        counts = (
            np.bincount(word_idx[word_labels == label], minlength=len(vocabulary))
            for label in (1, 0)
        )
        yield [
            names.dictionary,
            *(
                np.bincount(names.indices, freq[source_idx]).astype(np.int64)
                for freq in counts
            ),
        ]


def _count_cues_per_text(wanted: list[str], texts: list[bytes]) -> list[bytes]:
    """Count each text's distinct words matching each cue in ``wanted``, packed as one byte per cue (capped at 255)."""
    vocabulary, word_idx, text_idx = _distinct_words(texts)
    source_idx, names = cues(vocabulary.take(word_idx))
    cue_idx = pc.index_in(names, pa.array(wanted, pa.string())).fill_null(-1).to_numpy()
    counts = np.zeros((len(texts), len(wanted)), np.int32)
    np.add.at(counts, (text_idx[source_idx][cue_idx >= 0], cue_idx[cue_idx >= 0]), 1)
    return [row.tobytes() for row in counts.clip(max=255).astype(np.uint8)]


def _find_occurrences(
    lexicon: list[str], texts: list[bytes]
) -> list[list[tuple[int, int]]]:
    sequences = list(map(tokens, texts))
    vocabulary, _ = index_words(sequences)
    source_idx, names = cues(vocabulary)
    matched = set(
        vocabulary.take(
            pc.filter(source_idx, pc.is_in(names, pa.array(lexicon, pa.string())))
        ).to_pylist()
    )

    def find_spans(text: bytes) -> list[tuple[int, int]]:
        return [
            token.span()
            for token in TOKEN.finditer(text.decode(errors="replace"))
            if token[0] in matched
        ]

    return [
        [] if matched.isdisjoint(words) else find_spans(text)
        for text, words in zip(texts, sequences)
    ]


def _min_shingle_hash(text: bytes) -> int:
    words = text.split()
    shingles = zip(*(words[offset:] for offset in range(_DEDUP_SHINGLE_WORDS)))
    return min(map(crc32, map(b" ".join, shingles)), default=crc32(text))
