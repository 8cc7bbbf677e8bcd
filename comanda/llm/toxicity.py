"""Toxic passage detection using maximal-scoring segments of per-word log-odds.

Segments are found with the linear scan of Ruzzo and Tompa (1999). In clean text, the top segment
score follows an extreme-value distribution (Karlin and Altschul, 1990), which gives length-adjusted
p-values: in a long text, clean content does not dilute the score and chance hits do not inflate it.

Words are split on ASCII whitespace and punctuation, and compared in lowercase.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.batches import make_text_udf
from comanda.llm.frames import (
    sample_labelled_documents,
    sigmoid,
    temp_column_name,
    store,
)
from comanda.llm.words import (
    SPACES_AND_PUNCTUATION,
    Words,
    rolling_hashes,
    find_run_starts,
    word_hashes,
)
from comanda.storage.scratch import ScratchSpace

MAX_TRAINING_ROWS = 40_000
MAX_TERMS = 50_000
FOLDS = 5

# A term is a word or a stem (a word prefix followed by "-"). Stems cover unseen inflections.
STEM_LENGTHS = (5, 7)

# Dirichlet prior pseudocount per term, split between the classes in proportion to their size.
PRIOR_COUNT = 1.0

# Minimum log-likelihood ratio for a term to count as overrepresented in toxic documents.
MIN_TERM_EVIDENCE = 10.0

_FAMILY_SHINGLE = 5
_SCAN = "n_words bigint, segments array<struct<start: bigint, end: bigint, log_odds: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for each toxic term, plus a single default for all other words."""

    terms: Mapping[str, float]
    other: float


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration parameters.

    A clean text of `n` words is expected to have `rate * n * exp(-decay * s)` segments that score
    `s` or more. A document's log-odds are `intercept + slope * evidence`.
    """

    lexicon: Lexicon
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0
    significance: float = 0.05

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the toxicity probability, and all significant `passages`.

        A passage has `start` and `end` in code points (end exclusive), `log_odds` and `p_value`.
        Results depend only on the row's full text, so duplicate rows score the same. Null or empty
        text gets no passages and the lowest score.
        """
        scan_col = temp_column_name()
        scanned = docs.withColumn(
            scan_col, _scan_segments(F.col("text"), [self.lexicon], F.lit(0))
        )
        score = sigmoid(self.intercept + self.slope * self.evidence(F.col(scan_col)))
        passages = F.filter(
            self._rated(F.col(scan_col)), lambda s: s["p_value"] <= self.significance
        )
        return scanned.withColumns({"score": score, "passages": passages}).drop(
            scan_col
        )

    def evidence(self, scan: Column) -> Column:
        """Return log1p of the summed surprisal of significant segments, or of the best if none."""
        surprisals = F.transform(
            self._rated(scan), lambda segment: -F.log(segment["p_value"])
        )
        significant = F.filter(
            surprisals, lambda value: value >= -math.log(self.significance)
        )
        total = F.aggregate(significant, F.lit(0.0), lambda acc, value: acc + value)
        return F.log1p(F.greatest(total, F.array_max(surprisals)))

    def to_json(self) -> str:
        """Serialise the model to a single line of JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        """Deserialise a model from the output of `to_json`."""
        fields = json.loads(text)
        return cls(Lexicon(**fields.pop("lexicon")), **fields)

    def _rated(self, scan: Column) -> Column:
        def with_p_value(segment: Column) -> Column:
            expected = (
                self.rate * scan["n_words"] * F.exp(-self.decay * segment["log_odds"])
            )
            return segment.withField(
                "p_value", F.greatest(-F.expm1(-expected), F.lit(1e-300))
            )

        return F.transform(scan["segments"], with_p_value)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model of up to `max_terms` terms on at most `max_rows` documents labelled 0 or 1.

    Calibration scores each document with an out-of-fold lexicon. Null and conflicting labels are
    ignored, and duplicates count once. If no term is significant, e.g. with a single class or no
    labels, the model predicts the smoothed fraction of toxic labels for every text.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = store(
            _drop_near_duplicates(
                sample_labelled_documents(docs, labels, label, max_rows)
            ),
            scratch,
        )
        clean_count, toxic_count = sample.agg(
            *[F.count_if(F.col("label") == n) for n in (0, 1)]
        ).first()
        baseline_model = ToxicityModel(
            Lexicon({}, 0),
            intercept=math.log((toxic_count + 0.1) / (clean_count + 0.9)),
        )
        if not (clean_count and toxic_count):
            return baseline_model
        *fold_lexicons, lexicon = _fit_lexicons(
            store(_count_document_frequencies(sample), scratch), max_terms
        )
        if not lexicon.terms:
            return baseline_model
        scans = sample.select(
            "label",
            _scan_segments(F.col("text"), fold_lexicons, F.col("fold")).alias("scan"),
        )
        return _calibrate(lexicon, store(scans, scratch))


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], default_score: float
) -> list[tuple[int, int, float]]:
    """Return (first position, last position, score) of each maximal-scoring segment in linear time.

    `positions` must be ascending and have positive `scores`; all others score `default_score`. Two
    segments are merged only if the result scores strictly higher than both, so ties stay separate.
    """
    segments: list[tuple[int, int, float, float, int]] = []
    cumulative, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        start_total = cumulative + default_score * (position - prev_position - 1)
        cumulative, prev_position, first, predecessor = (
            start_total + score,
            position,
            position,
            len(segments) - 1,
        )
        while True:
            # Each segment points to the nearest earlier one starting at a lower cumulative score.
            while predecessor >= 0 and segments[predecessor][2] >= start_total:
                predecessor = segments[predecessor][4]
            if predecessor < 0 or segments[predecessor][3] >= cumulative:
                break
            merge_index = predecessor
            first, _, start_total, _, predecessor = segments[merge_index]
            del segments[merge_index:]
        segments.append((first, position, start_total, cumulative, predecessor))
    return [
        (first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in segments
    ]


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, whose rare words would otherwise appear predictive of their class."""
    minhash = make_text_udf(_min_shingle_hash, "bigint")(F.col("text"))
    return (
        sample.withColumn("family", F.coalesce(minhash, F.xxhash64("text")))
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .select(
            "label", "text", F.pmod(F.xxhash64("family"), F.lit(FOLDS)).alias("fold")
        )
    )


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` documents containing each word, per fold."""
    distinct_words = make_text_udf(_distinct_words, "array<string>")(
        F.make_valid_utf8("text")
    )
    is_toxic = F.col("label") == 1
    return (
        sample.select("label", "fold", distinct_words.alias("words"))
        .select("label", "fold", F.explode("words").alias("word"))
        .groupBy("word", "fold")
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
    )


def _fit_lexicons(counts: DataFrame, max_terms: int) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all folds."""
    word, folds = F.col("word"), range(FOLDS + 1)
    sums = [
        F.coalesce(F.sum(F.when(F.col("fold") != fold, F.col(name))), F.lit(0))
        for fold in folds
        for name in ("toxic", "clean")
    ]
    totals = [total + 1 for total in counts.agg(*sums).first()]
    term_scores = [
        _score_term(*term_counts, *class_totals)
        for term_counts, class_totals in zip(batched(sums, 2), batched(totals, 2))
    ]
    stems = [
        F.when(F.length(word) >= n, F.concat(word[1:n], F.lit("-")))
        for n in STEM_LENGTHS
    ]
    by_term = counts.withColumn("term", F.explode(F.array(word, *stems))).dropna(
        subset="term"
    )
    top_terms = (
        by_term.groupBy("term")
        .agg(
            F.array(*[odds for odds, _ in term_scores]).alias("odds"),
            term_scores[-1][1].alias("evidence"),
        )
        .filter(F.array_max("odds").isNotNull())
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    )
    terms = [
        {row.term: row.odds[fold] for row in top_terms if row.odds[fold]}
        for fold in folds
    ]

    toxic_terms = pa.table({"term": pa.array(list(terms[-1]), pa.string())})
    matched = by_term.join(
        F.broadcast(counts.sparkSession.createDataFrame(toxic_terms)), "term"
    )
    toxic_count, clean_count = matched.drop("term").distinct().agg(*sums[-2:]).first()
    default_log_odds = math.log1p(-toxic_count / totals[-2]) - math.log1p(
        -clean_count / totals[-1]
    )
    return [Lexicon(fold_terms, default_log_odds) for fold_terms in terms]


def _score_term(
    toxic_count: Column, clean_count: Column, toxic_total: int, clean_total: int
) -> tuple[Column, Column]:
    """Return a term's log-odds (null unless significantly positive) and log-likelihood ratio."""
    toxic_share = toxic_total / (toxic_total + clean_total)
    log_odds = F.log(toxic_count / toxic_share + PRIOR_COUNT) - F.log(
        clean_count / (1 - toxic_share) + PRIOR_COUNT
    )
    evidence = sum(
        F.when(
            count > 0,
            count * F.log(count / (expected_share * (toxic_count + clean_count))),
        ).otherwise(0.0)
        for count, expected_share in (
            (toxic_count, toxic_share),
            (clean_count, 1 - toxic_share),
        )
    )
    return F.when((log_odds > 0) & (evidence >= MIN_TERM_EVIDENCE), log_odds), evidence


def _calibrate(lexicon: Lexicon, scans: DataFrame) -> ToxicityModel:
    """Fit the extreme-value distribution on clean documents, then a logistic regression on all.

    One pseudo-segment of score 1 is added, since exact log-odds would have a decay rate of 1.
    """
    clean_scans = scans.filter(F.col("label") == 0).select("scan.*")
    log_odds_sum = F.aggregate(
        "segments.log_odds", F.lit(0.0), lambda acc, value: acc + value
    )
    sums = [
        F.sum("n_words"),
        F.sum(F.size("segments")),
        F.sum(log_odds_sum.cast("decimal(24,6)")),
    ]
    num_words, num_segments, total_score = (
        float(value or 0) + 1 for value in clean_scans.agg(*sums).first()
    )
    model = ToxicityModel(
        lexicon, rate=num_segments / num_words, decay=num_segments / total_score
    )

    evidence_bins = scans.groupBy(
        "label", F.round(model.evidence(F.col("scan")), 2).alias("evidence")
    )
    evidence_bins = (
        evidence_bins.count().repartition(1).sortWithinPartitions("label", "evidence")
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False
    )
    fitted = regression.fit(
        evidence_bins.withColumn("features", array_to_vector(F.array("evidence")))
    )
    return replace(
        model, intercept=fitted.intercept, slope=max(float(fitted.coefficients[0]), 0.0)
    )


def _scan_segments(
    text: Column, lexicons: Sequence[Lexicon], lexicon_index: Column
) -> Column:
    """Return a text's `n_words` and maximal `segments`, using the lexicon at `lexicon_index`."""
    terms = sorted({term for lexicon in lexicons for term in lexicon.terms})
    odds = np.array(
        [[*(lexicon.terms.get(t, 0.0) for t in terms), 0.0] for lexicon in lexicons]
    )
    default_log_odds = [lexicon.other for lexicon in lexicons]
    scan = partial(_scan_texts, pa.array(terms, pa.string()), odds, default_log_odds)
    return make_text_udf(scan, _SCAN)(F.make_valid_utf8(text), lexicon_index)


def _scan_texts(
    terms: pa.Array,
    odds: np.ndarray,
    others: Sequence[float],
    texts: pa.Array,
    choices: pa.Array,
) -> list[tuple]:
    words = Words(texts, SPACES_AND_PUNCTUATION)
    choices = choices.to_numpy()
    codes, dictionary = _lowercase_words(words)
    stems = [pc.utf8_slice_codeunits(dictionary, 0, length) for length in STEM_LENGTHS]
    forms = [
        dictionary,
        *[pc.binary_join_element_wise(stem, "-", "") for stem in stems],
    ]
    term_indices = [
        pc.index_in(form, terms).fill_null(len(terms)).to_numpy() for form in forms
    ]
    scores = np.max([odds[:, indices] for indices in term_indices], axis=0)[
        choices[words.rows], codes
    ]

    hits = np.flatnonzero(scores)
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )

    def to_char_offset(row: int, byte_offset: int) -> int:
        before_row, before_offset = continuation_offsets.searchsorted(
            [words.offsets[row], byte_offset]
        )
        return byte_offset - words.offsets[row] - (before_offset - before_row)

    scans = []
    for row, (start, end) in enumerate(pairwise(np.searchsorted(hits, words.bounds))):
        first_word, row_hits = words.bounds[row], hits[start:end]
        word_segments = find_maximal_segments(
            (row_hits - first_word).tolist(),
            scores[row_hits].tolist(),
            others[choices[row]],
        )
        segments = [
            (
                to_char_offset(row, words.starts[first_word + first]),
                to_char_offset(row, words.ends[first_word + last]),
                score,
            )
            for first, last, score in word_segments
        ]
        scans.append((words.counts[row], segments))
    return scans


def _lowercase_words(words: Words) -> tuple[np.ndarray, pa.Array]:
    codes, dictionary = words.encode()
    lowercased = pc.utf8_lower(dictionary.cast(pa.string())).dictionary_encode()
    return lowercased.indices.to_numpy()[codes], lowercased.dictionary


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = Words(texts, SPACES_AND_PUNCTUATION)
    codes, dictionary = _lowercase_words(words)
    pairs = np.sort(words.rows << 32 | codes)
    pairs = pairs[find_run_starts(pairs)]
    bounds = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(bounds, dictionary.take(pairs & 0xFFFFFFFF))


def _min_shingle_hash(texts: pa.Array) -> list[int | None]:
    words = Words(texts, SPACES_AND_PUNCTUATION)
    codes, dictionary = words.encode()
    starts = words.window_starts(_FAMILY_SHINGLE)
    hashes = rolling_hashes(word_hashes(dictionary)[0][codes], starts, _FAMILY_SHINGLE)
    bounds = pairwise(np.searchsorted(starts, words.bounds))
    return [
        hashes[start:end].view(np.int64).min() if end > start else None
        for start, end in bounds
    ]
