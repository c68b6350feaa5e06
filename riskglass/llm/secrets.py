"""Secret detection: a high-recall regex finds candidates and a random forest filters false positives.

The features are a candidate's length, its character-class transitions, its dictionary word
coverage, and the words in its path and surrounding context. Both feature extraction and forest
inference run as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskglass.llm.documents import (
    DOC_KEY_COLUMNS,
    compute_once,
    let,
    extract_matches,
    null_to_empty,
    select_texts,
)
from riskglass.llm.forest import fit_forest
from riskglass.llm.scratch import ScratchSpace, bounded_sample

# Matches an assigned value of eight or more printable characters, or any long key-like string.
CANDIDATE_PATTERN = (
    r"""(?<=["'=])(?<=[=:]["']|[=:] ["']|\w=)[!#-&(-~]{8,}+"""
    r"|(?<![\w+/-])[\w+/-]{16,}+={0,2}"
)
CONTEXT_CHARS = 60
CONTEXT_WORDS = 3
# Matches plain words and the parts of identifiers such as apiKey and API_KEY.
IDENTIFIER_PART_PATTERN = "[A-Z]?[a-z]+|[A-Z]+(?![a-z])"
SHORTEST_WORD, LONGEST_WORD = 3, 12
DICTIONARY_WORDS = 3000
# Minimum absolute z-score for a context word to be selected as a cue for a label.
CUE_STRENGTH = 3.0
MAX_CUES = 1000


@dataclass(frozen=True)
class Vocabulary:
    """A dictionary of common words, plus cue words keyed by context location and label."""

    dictionary: Sequence[str]
    cues: Mapping[tuple[str, bool], Sequence[str]]

    def features(self) -> dict[str, Column]:
        """Build the feature columns from ``candidate``, ``before``, ``after`` and ``path``."""
        candidate = F.col("candidate")
        length = F.length(candidate)

        def matches_per_char(pattern: str) -> Column:
            return F.regexp_count(candidate, F.lit(pattern)) / length

        def count_cues(context_words: Column, cues: Sequence[str]) -> Column:
            return F.size(
                F.array_intersect(context_words, F.split(F.lit(" ".join(cues)), " "))
            )

        feature_cols = {
            "n_chars": length,
            "transitions": matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
            - 1 / length,
            "repeats": matches_per_char(r"(.)(?=\1)"),
            "digits": matches_per_char("[0-9]"),
            "capitals": matches_per_char("[A-Z]"),
            "signs": matches_per_char("[^a-zA-Z0-9]"),
            "coverage": self._covered_chars() / length,
            "assigned": F.col("before").rlike(r"""[=:] ?["']?\z"""),
        }
        for location, context_words in _extract_context_words().items():
            feature_cols[f"alarming_{location}"] = count_cues(
                context_words, self.cues.get((location, True), ())
            )
            feature_cols[f"calming_{location}"] = count_cues(
                context_words, self.cues.get((location, False), ())
            )
        return {name: feature.cast("double") for name, feature in feature_cols.items()}

    def _covered_chars(self) -> Column:
        """Count the candidate's characters that are covered by at least one dictionary word."""
        dictionary_sql = ", ".join(f"'{word}'" for word in self.dictionary) or "NULL"
        # For each position, look ahead to find the length of the longest dictionary word starting there.
        match_lengths = F.expr(f"""transform(
                regexp_extract_all(lower(candidate), '(?s)(?=([a-z]{{0,{LONGEST_WORD}}})).', 1),
                ahead -> if(length(ahead) < {SHORTEST_WORD}, 0, zeroifnull(array_max(filter(
                    sequence({SHORTEST_WORD}, length(ahead)),
                    n -> substring(ahead, 1, n) IN ({dictionary_sql}))))))""")

        def accumulate_coverage(acc: Column, match_length: Column) -> Column:
            remaining = F.greatest(acc[0] - 1, match_length)
            return F.array(remaining, acc[1] + (remaining > 0).cast("int"))

        return F.aggregate(
            match_lengths,
            F.array(F.lit(0), F.lit(0)).cast("array<int>"),
            accumulate_coverage,
        )[1]


@dataclass(frozen=True)
class SecretModel:
    vocabulary: Vocabulary
    forest_sql: str


def fit_secret_model(
    findings: DataFrame, max_findings: int = 20_000, trees: int = 25, max_depth: int = 8
) -> SecretModel:
    """Train the model on a hash-based sample of at most ``max_findings`` labelled findings.

    A finding is a row from ``find_candidates`` with a ``label``: 1 for a secret and 0 for a false
    positive. Other labels and empty candidates are ignored, null context is treated as empty, and
    rows are deduplicated. The dictionary holds the most frequent context words. With no findings
    there are no known false positives, so the model classifies every candidate as a secret.
    """
    text_cols = [
        null_to_empty(name).alias(name)
        for name in ("candidate", "before", "after", "path")
    ]
    valid_findings = (
        findings.select(*text_cols, F.col("label").try_cast("double").alias("label"))
        .filter("label IN (0, 1) AND candidate != ''")
        .distinct()
    )
    with ScratchSpace() as scratch:
        sample_hash = F.xxhash64(*valid_findings.columns)
        examples = scratch.keep(
            bounded_sample(scratch.keep(valid_findings), max_findings, sample_hash)
        )
        base_rate = examples.select(F.avg("label")).first()[0]
        if base_rate in (None, 0, 1):
            return SecretModel(Vocabulary((), {}), "0D" if base_rate == 0 else "1D")
        vocabulary = Vocabulary(
            _build_dictionary(examples), _select_cue_words(examples, base_rate)
        )
        features = vocabulary.features()
        training_df = scratch.keep(
            examples.withColumns(features).select("label", *features)
        )
        return SecretModel(
            vocabulary, fit_forest(training_df, list(features), trees, max_depth)
        )


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return each ``candidate`` with its document key, ``start`` and ``before``/``after`` context.

    ``start`` is a zero-based offset in code points. ``path`` names the column holding the source
    path, which is returned as ``path`` and is empty if omitted or null. Texts are scanned without
    truncation, and null or empty texts have no candidates. Null ids are preserved, rows are
    deduplicated, other columns are ignored, and empty input returns no rows.
    """
    source_path = null_to_empty(F.col(path).cast("string")) if path else F.lit("")
    matches_df = compute_once(
        select_texts(docs, source_path.alias("path")),
        found=extract_matches("text", CANDIDATE_PATTERN),
    )

    def attach_context(gaps: Column) -> Column:
        return F.transform(
            "found",
            lambda candidate, i: F.struct(
                i.alias("n"),
                F.length(gaps[i]).alias("gap"),
                candidate.alias("candidate"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    cumulative_window = Window.partitionBy(*DOC_KEY_COLUMNS, "path").orderBy("n")
    end_offset = F.sum(F.col("gap") + F.length("candidate")).over(cumulative_window)
    return (
        matches_df.filter(F.size("found") > 0)
        .select(
            *DOC_KEY_COLUMNS,
            "path",
            F.inline(let(F.split("text", CANDIDATE_PATTERN), attach_context)),
        )
        .distinct()
        .withColumn("start", end_offset - F.length("candidate"))
        .select(*DOC_KEY_COLUMNS, "path", "start", "candidate", "before", "after")
    )


def score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``score``, the fraction of trees voting "secret", to the output of ``find_candidates``."""
    features = model.vocabulary.features()
    features_df = compute_once(candidates.drop(*features), **features)
    return features_df.withColumn("score", F.expr(model.forest_sql)).drop(*features)


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return each candidate from ``find_candidates`` with its ``score`` and ``is_secret`` flag.

    The threshold is inclusive. The output omits the value itself, and instead has its span
    [``start``, ``end``) and a SHA-256 ``fingerprint`` for matching identical values.
    """
    return score_candidates(find_candidates(docs, path), model).select(
        "doc_id",
        "path",
        "start",
        (F.col("start") + F.length("candidate")).alias("end"),
        F.sha2("candidate", 256).alias("fingerprint"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def _split_identifiers(text: Column | str) -> Column:
    return F.transform(
        extract_matches(text, IDENTIFIER_PART_PATTERN), lambda part: F.lower(part)
    )


def _extract_context_words() -> dict[str, Column]:
    """Extract the words nearest to the candidate on its line, and the words in its path."""
    words_before = _split_identifiers(F.substring_index("before", "\n", -1))
    return {
        "before": F.slice(F.reverse(words_before), 1, CONTEXT_WORDS),
        "after": F.slice(
            _split_identifiers(F.substring_index("after", "\n", 1)), 1, CONTEXT_WORDS
        ),
        "path": _split_identifiers("path"),
    }


def _build_dictionary(examples: DataFrame) -> list[str]:
    top_words = (
        examples.select(
            F.explode(
                _split_identifiers(F.concat_ws(" ", "before", "after", "path"))
            ).alias("word")
        )
        .filter(F.length("word").between(SHORTEST_WORD, LONGEST_WORD))
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(DICTIONARY_WORDS)
    )
    return [row.word for row in top_words.collect()]


def _select_cue_words(
    examples: DataFrame, base_rate: float
) -> dict[tuple[str, bool], list[str]]:
    context_structs = [
        F.struct(
            F.lit(location).alias("place"),
            F.array_distinct(context_words).alias("words"),
        )
        for location, context_words in _extract_context_words().items()
    ]
    z_score = (F.avg("label") - base_rate) * F.sqrt(
        F.count("*") / (base_rate * (1 - base_rate))
    )
    top_cues = (
        examples.select("label", F.inline(F.array(*context_structs)))
        .select("label", "place", F.explode("words").alias("word"))
        .groupBy("place", "word")
        .agg(z_score.alias("lean"))
        .filter(F.abs("lean") >= CUE_STRENGTH)
        .orderBy(F.abs("lean").desc(), "place", "word")
        .limit(MAX_CUES)
    )
    cues = {}
    for row in top_cues.collect():
        cues.setdefault((row.place, row.lean > 0), []).append(row.word)
    return cues
