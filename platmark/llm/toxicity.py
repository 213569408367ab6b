"""Clause-level toxicity scoring with a weighted finite-state grammar.

A lexicon maps each word to a role and each insult to a hazard. The grammar (``abuse_grammar``)
detects insults and threats and weights them by target, negation and reported speech. A clause's
weight is the sum of its weighted hazards, and a text is toxic with probability
``1 - exp(-total weight)``, so a single clause is enough to make it toxic.

Corpus-specific insults are learnt from labelled documents under the same noisy-OR model, in which
a word gains weight only from toxic documents that no other word explains.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    endswith,
    exp,
    explode,
    explode_outer,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    substring,
    when,
)

from platmark.llm import abuse_grammar
from platmark.llm.abuse_grammar import (
    ABUSE,
    BOUNDARY_SYMBOLS,
    INSULT,
    LINE,
    MENACE,
    TRIGGER_SYMBOLS,
    WORD,
)
from platmark.llm.labelled import sample_labelled_examples
from platmark.llm.ragged import Ragged
from platmark.llm.texts import block_udf, lookup_indices, split_words
from platmark.runtime import cached, materialize, create_local_dataframe

STEM_BYTES = (4, 5, 6, 7, 8)
STEM_MARK = b"*"
LISTED_RISK = 0.7
THREAT_RISK = 0.8
MAX_RISK = 0.9
BASELINE_RISK = 0.01

_PUNCTUATION = b'\n!"(),.:;?'
_BYTE_CLASSES = bytes(
    (
        _PUNCTUATION.index(byte) + 2
        if byte in _PUNCTUATION
        else byte > 127 or chr(byte).isalnum() or byte in b"'"
    )
    for byte in range(256)
)
# Normalise typographic quotes to ASCII and treat other non-ASCII symbols as word separators.
_CHAR_REPLACEMENTS = {"[‘’]": "'", "[“”„«»]": '"', r"[^\x00-\x7f\pL\pM\pN]": " "}
_CLAUSE_TYPE = pa.struct(
    {"kind": pa.string(), "clause": pa.string(), "weight": pa.float64()}
)


@dataclass(frozen=True)
class LexiconSettings:
    """Settings for learning the insult lexicon.

    ``max_examples`` caps the labelled sample. A candidate term is a word found in at least
    ``min_support`` toxic examples, or a stem shared by at least ``min_stem_words`` words from toxic
    examples, and must be rare in non-toxic ones. ``doubt`` is a smoothing pseudo-count of non-toxic
    examples containing the term. All (candidate, toxic example) pairs are used for fitting: in
    memory up to ``local_uses`` pairs, otherwise with one Spark aggregation per step. Both paths
    give the same result.
    """

    max_examples: int = 20_000
    min_support: int = 2
    min_stem_words: int = 4
    min_precision: float = 0.7
    doubt: float = 2.0
    min_risk: float = 0.1
    steps: int = 300
    local_uses: int = 2**22


class ToxicityModel:
    """A toxicity model that combines the composed grammar with a lexicon.

    ``risks`` maps a lowercase word, or a stem ending in ``*``, to the probability that it makes
    a neutral clause toxic. Built-in insults default to ``LISTED_RISK`` unless overridden.
    """

    def __init__(self, risks: Mapping[bytes, float] | None = None):
        roles = {
            word.encode(): role for word, role in abuse_grammar.get_word_roles().items()
        }
        self.risks = dict.fromkeys(_listed_insults(), LISTED_RISK) | dict(risks or {})
        self._grammar = abuse_grammar.build_grammar()
        self._role_words = pa.array(list(roles), pa.binary())
        self._roles = np.array([*roles.values(), WORD], np.uint8)
        self._terms = pa.array(list(self.risks), pa.binary())
        self._hazards = -np.log1p(-np.minimum([*self.risks.values(), 0.0], MAX_RISK))

    def clauses(self, text: Column | str) -> Column:
        """Return a text's matched clauses in order, as ``(kind, clause, weight)`` structs."""
        return_type = "array<struct<kind: string, clause: string, weight: double>>"
        return block_udf(self._match_block, return_type)(make_valid_utf8(text))

    def _match_block(self, texts: pa.Array) -> pa.Array:
        vocab, word_ids = _tokenise(texts)
        hazards = sum(
            self._hazards[lookup_indices(form, self._terms)]
            for form in _iter_word_forms(vocab)
        )
        roles = self._roles[lookup_indices(vocab, self._role_words)]
        roles[(roles == WORD) & (hazards > 0)] = INSULT

        trigger_counts = word_ids.where(
            np.isin(roles, TRIGGER_SYMBOLS)[word_ids.values]
        ).lengths()
        matches: list[list[tuple]] = [[] for _ in range(len(word_ids))]
        for row in np.flatnonzero(trigger_counts):
            for kind, span, weight in self._match(
                roles[word_ids[row]], hazards[word_ids[row]]
            ):
                clause = b" ".join(vocab.take(word_ids[row][span]).to_pylist())
                matches[row].append((kind, clause.decode(), weight))
        return pa.array(matches, pa.list_(_CLAUSE_TYPE))

    def _match(
        self, roles: np.ndarray, hazards: np.ndarray
    ) -> Iterator[tuple[str, slice, float]]:
        kind, start, total = "insult", 0, 0.0
        for pos, (output, weight) in enumerate(
            self._grammar.run([*roles.tolist(), LINE])
        ):
            if output == ABUSE:
                total += weight * hazards[pos]
            elif output == MENACE:
                kind = "threat"
                total = total - weight * math.log1p(-THREAT_RISK)
            elif output in BOUNDARY_SYMBOLS:
                if total:
                    yield kind, slice(start, pos), total * weight
                kind, start, total = "insult", pos + 1, 0.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: LexiconSettings = LexiconSettings(),
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Learn an insult lexicon from the texts and 0/1 labels of ``sample_labelled_examples``.

    Examples are deduplicated by label and word set. With no examples, the model contains only
    the built-in words.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, settings.max_examples, id_col, text_col
    )
    words = block_udf(_distinct_words, "array<binary>")(make_valid_utf8("text"))
    tokenised = examples.select("doc_id", "label", sort_array(words).alias("words"))
    deduplicated = tokenised.groupBy("label", "words").agg(
        F.min("doc_id").alias("doc_id")
    )
    with cached(deduplicated):
        doc_words = deduplicated.select(
            "doc_id", "label", explode_outer("words").alias("word")
        )
        candidates = _select_candidate_terms(doc_words, settings)
        term_ranks = create_local_dataframe(
            docs.sparkSession, enumerate(candidates.term), "rank int, term binary"
        )
        toxic_terms = _explode_terms(doc_words.where("label = 1")).join(
            broadcast(term_ranks), "term"
        )
        causes = toxic_terms.groupBy("doc_id").agg(
            sort_array(collect_list("rank")).alias("ranks")
        )
        if candidates.toxic.sum() <= settings.local_uses:
            e_step = partial(
                _compute_responsibilities,
                causes.toArrow().sort_by("doc_id")["ranks"].combine_chunks(),
            )
        else:
            e_step = partial(
                _aggregate_responsibilities, materialize(causes.select("ranks"))
            )
    risks = _fit_noisy_or(candidates, e_step, settings)
    keep_mask = (risks >= settings.min_risk) | candidates.listed.to_numpy()
    return ToxicityModel(
        dict(zip(candidates.term[keep_mask], risks[keep_mask].tolist(), strict=True))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``clauses``, ``score`` and 0/1 ``predicted`` columns.

    The score depends only on the full text, so duplicate rows score the same and nulls in other
    columns have no effect. A text with no matches, including an empty or null one, scores
    ``BASELINE_RISK``. A score of exactly 0.5 predicts 1. Empty input returns an empty DataFrame.
    """
    with_clauses = docs.withColumn("clauses", model.clauses(text_col))
    scored = with_clauses.withColumn("score", _toxicity_probability(col("clauses")))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(_toxicity_probability(model.clauses(text_col)) < threshold)


def _toxicity_probability(clauses: Column) -> Column:
    total_weight = aggregate(clauses, lit(0.0), lambda acc, clause: acc + clause.weight)
    return 1 - (1 - BASELINE_RISK) * exp(-total_weight)


def _listed_insults() -> list[bytes]:
    return abuse_grammar.ROLE_WORDS[INSULT].encode().split()


def _tokenise(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts into lowercase words and punctuation, keeping only word-internal apostrophes."""
    for pattern, replacement in _CHAR_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    vocab, word_ids = split_words(texts, _BYTE_CLASSES)
    normalised = pc.ascii_trim(pc.utf8_lower(vocab.cast(pa.string())), "'")
    return normalised.cast(pa.binary()), word_ids


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their marked stems of each length (null unless the word is longer)."""
    yield words
    for length in STEM_BYTES:
        stems = pc.binary_replace_slice(words, length, 2**31, STEM_MARK)
        yield pc.if_else(pc.greater(pc.binary_length(words), length), stems, None)


def _explode_terms(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into one ``term`` row per form, matching ``_iter_word_forms``."""
    stems = (
        when(octet_length("word") > n, concat(substring("word", 1, n), lit(STEM_MARK)))
        for n in STEM_BYTES
    )
    return words.withColumn("term", explode(array("word", *stems))).dropna(
        subset="term"
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    vocab, word_ids = _tokenise(texts)
    encoded = vocab.dictionary_encode()
    packed_keys = word_ids.owners() << 32 | encoded.indices.to_numpy()[word_ids.values]
    packed_keys, _ = np.unique(packed_keys, return_counts=True)
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(word_ids) + 1))
    return Ragged(packed_keys & (2**32 - 1), offsets).to_lists(encoded.dictionary)


def _select_candidate_terms(
    doc_words: DataFrame, settings: LexiconSettings
) -> pd.DataFrame:
    """Return candidate terms with their ``toxic`` and ``total`` counts, by descending support."""
    word_counts = doc_words.groupBy("word").agg(
        count_if(col("label") == 1).alias("bad"), count("*").alias("all")
    )
    term_stats = (
        _explode_terms(word_counts)
        .groupBy("term")
        .agg(
            F.sum("bad").alias("toxic"),
            F.sum("all").alias("total"),
            count_if(col("bad") > 0).alias("words"),
            col("term").isin(_listed_insults()).alias("listed"),
        )
    )
    # A stem shared by too few words would overgeneralise one insult to benign words with its prefix.
    is_eligible = ~endswith("term", lit(STEM_MARK)) | (
        col("words") >= settings.min_stem_words
    )
    min_toxic_count = greatest(
        lit(settings.min_support), settings.min_precision * col("total")
    )
    candidates = term_stats.where(
        col("listed") | (is_eligible & (col("toxic") >= min_toxic_count))
    )
    return candidates.orderBy(desc("toxic"), "term").toArrow().to_pandas()


def _fit_noisy_or(
    terms: pd.DataFrame,
    e_step: Callable[[np.ndarray], np.ndarray],
    settings: LexiconSettings,
) -> np.ndarray:
    """Estimate each term's risk by expectation maximisation over the toxic examples' terms."""
    prior = settings.doubt * LISTED_RISK * terms.listed.to_numpy(float)
    smoothed_totals = terms.total.to_numpy() + settings.doubt
    risks = (terms.toxic.to_numpy() + prior) / smoothed_totals
    for _ in range(settings.steps):
        risks = (e_step(risks) + prior) / smoothed_totals
    return risks


def _compute_responsibilities(causes: pa.ListArray, risks: np.ndarray) -> np.ndarray:
    """Return the expected number of these toxic examples attributable to each term (the E-step)."""
    term_ids = causes.flatten().to_numpy()
    example_ids = pc.list_parent_indices(causes).to_numpy()
    non_toxic_probs = np.exp(
        np.bincount(example_ids, np.log1p(-risks[term_ids]), len(causes))
    )
    responsibilities = (
        risks[term_ids] / (1 - (1 - BASELINE_RISK) * non_toxic_probs)[example_ids]
    )
    return np.bincount(term_ids, responsibilities, len(risks))


def _aggregate_responsibilities(causes: DataFrame, risks: np.ndarray) -> np.ndarray:
    """Run ``_compute_responsibilities`` on a ``ranks`` DataFrame, collecting only per-term totals."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = sum(
            (_compute_responsibilities(batch["ranks"], risks) for batch in batches),
            np.zeros(len(risks)),
        )
        nonzero_ranks = np.flatnonzero(subtotal)
        yield pa.record_batch({"rank": nonzero_ranks, "blame": subtotal[nonzero_ranks]})

    subtotals = causes.mapInArrow(sum_partition, "rank long, blame double")
    totals = subtotals.groupBy("rank").agg(F.sum("blame").alias("blame")).toArrow()
    return np.bincount(
        totals["rank"].to_numpy(), totals["blame"].to_numpy(), len(risks)
    )
