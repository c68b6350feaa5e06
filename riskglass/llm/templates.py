"""Boilerplate removal: drop lines that match a recurring template, using a log-template tree.

The tree has a fixed depth and routes each line by its token count, then by its leading tokens.
Lines in the same leaf are compared position by position, and positions that vary become wildcards
in the template. Log parsers build this tree incrementally. Here each level is a SQL grouping over
the whole corpus, so the result does not depend on row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskglass.llm.documents import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    compute_once,
    let,
    lines,
    pack_rows,
    select_texts,
    unpack_rows,
    words,
)
from riskglass.llm.scratch import ScratchSpace, materialise
from riskglass.operators.joins import broadcast_if_small

WILDCARD = "<*>"
# Tokens treated as variable at any position: anything with a digit, email addresses and URLs.
VARIABLE_TOKEN_PATTERN = r"\d|@|://"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for the tree structure and the template recurrence threshold.

    Lines with the same template share their first ``leading_tokens`` tokens and match on at least
    a ``similarity`` fraction of all tokens. Numbers, email addresses and URLs all match each other.
    A template is recurring if it appears in at least ``min_documents`` distinct texts, so duplicate
    documents count once.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.leading_tokens < 0:
            raise ValueError(
                "similarity must lie in (0, 1] and leading_tokens not be negative"
            )

    def leaf(self, tokens: Column) -> Column:
        """Return the hash of a line's path through the tree, or null for a blank line."""
        path_hash = F.xxhash64(
            F.size(tokens),
            _mask_variable_tokens(F.slice(tokens, 1, self.leading_tokens)),
        )
        return F.when(F.size(tokens) > 0, path_hash)


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove the lines found by ``find_template_lines`` and add ``n_lines`` and ``n_dropped_lines``.

    With ``keep_first``, each template is retained in the documents with the smallest id that
    contains it, so a widely shared passage is not lost entirely. No row is dropped, even if all its
    lines are removed. Blank lines are preserved, and a text with no lines to remove (including
    null) is unchanged.
    """
    template_lines = find_template_lines(docs, tree)
    if keep_first:
        template_lines = template_lines.filter("NOT doc_id <=> first_id")
    lines_to_drop = template_lines.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list("line_no").alias("dropped")
    )

    def join_retained_lines(doc_lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: doc_lines[line_no]), "\n"
        )

    text = F.col("row.text")
    return unpack_rows(
        join_on_doc_key(pack_rows(docs), materialise(lines_to_drop).rows),
        text=F.when(F.col("dropped").isNull(), text).otherwise(
            let(lines(text), join_retained_lines)
        ),
        n_lines=F.when(text != "", F.size(lines(text))).otherwise(0).cast("long"),
        n_dropped_lines=F.zeroifnull(F.array_size("dropped")).cast("long"),
    )


def find_template_lines(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return the document key and zero-based ``line_no`` of each line with a recurring ``template``.

    ``n_documents`` is the number of distinct texts with that template and ``first_id`` is their
    smallest id. Lines are split on line feeds and have no length limit. Blank lines and null texts
    have no template, and a line of only numbers and symbols matches only identical lines. Rows are
    deduplicated, null ids are preserved, other columns are ignored, and empty input returns no
    rows.
    """
    nonblank_lines = compute_once(
        select_texts(docs).select(
            *DOC_KEY_COLUMNS, F.posexplode(lines("text")).alias("line_no", "line")
        ),
        leaf=let(words("line"), tree.leaf),
    ).filter("leaf IS NOT NULL")
    with ScratchSpace() as scratch:
        # Prune early: most leaves have too few documents for any template to recur.
        frequent_leaves = scratch.keep(
            _find_recurring_values(nonblank_lines, "leaf", tree).select("leaf")
        )
        candidates = scratch.keep(
            nonblank_lines.join(
                broadcast_if_small(frequent_leaves), "leaf", "left_semi"
            )
            .select(
                *DOC_KEY_COLUMNS,
                "line_no",
                "leaf",
                let(words("line"), _line_shape).alias("tokens"),
            )
            .withColumn("shape", F.xxhash64("tokens"))
        )
        templates = broadcast_if_small(
            scratch.keep(_infer_templates(candidates, tree, scratch))
        )
        line_columns = [*DOC_KEY_COLUMNS, "line_no", "template"]
        parsed_lines = scratch.keep(
            candidates.join(templates, ["leaf", "shape"])
            .select(*line_columns)
            .distinct()
        )
        recurring_templates = broadcast_if_small(
            scratch.keep(_find_recurring_values(parsed_lines, "template", tree))
        )
        # No aggregation follows this join, so Spark can split partitions skewed by a common template.
        template_lines = parsed_lines.join(recurring_templates, "template")
        return materialise(
            template_lines.select(*line_columns, "n_documents", "first_id")
        ).rows


def _find_recurring_values(
    df: DataFrame, column: str, tree: TemplateTreeConfig
) -> DataFrame:
    return (
        df.groupBy(column)
        .agg(
            F.count_distinct("text_hash").alias("n_documents"),
            F.min("doc_id").alias("first_id"),
        )
        .filter(F.col("n_documents") >= tree.min_documents)
    )


def _mask_variable_tokens(tokens: Column) -> Column:
    return F.transform(
        tokens,
        lambda token: F.when(token.rlike(VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )


def _line_shape(tokens: Column) -> Column:
    def null_if_no_letters(masked_tokens: Column) -> Column:
        return F.when(
            F.exists(masked_tokens, lambda token: token.rlike(r"\p{L}")), masked_tokens
        )

    return F.coalesce(let(_mask_variable_tokens(tokens), null_if_no_letters), tokens)


def _infer_templates(
    candidates: DataFrame, tree: TemplateTreeConfig, scratch: ScratchSpace
) -> DataFrame:
    """Infer the ``template`` of each distinct line ``shape`` per leaf, skipping any that cannot recur.

    A token's support is the number of lines in the leaf that have it at the same position.
    ``backbone`` is the support reached by the required fraction of a line's tokens, so it bounds
    the template's frequency. A token is variable if its support is below ``min_documents`` or at
    most half of ``backbone``.
    """
    shapes = scratch.keep(
        candidates.groupBy("leaf", "shape").agg(
            F.first("tokens").alias("tokens"),
            F.count_distinct("text_hash").alias("weight"),
        )
    )
    token_slots = shapes.select(
        "leaf", "shape", "weight", F.posexplode("tokens").alias("at", "token")
    )
    token_slots = token_slots.withColumn(
        "slot", F.xxhash64("leaf", "at", "token")
    ).drop("token")
    frequent_slots = scratch.keep(
        token_slots.groupBy("slot")
        .agg(F.sum("weight").alias("support"))
        .filter(F.col("support") >= tree.min_documents)
    )
    support_by_shape = (
        token_slots.join(broadcast_if_small(frequent_slots), "slot")
        .groupBy("leaf", "shape")
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "at")), asc=False).alias(
                "common"
            )
        )
    )
    tokens = F.col("tokens")
    min_matching_tokens = F.ceil(F.round(F.size(tokens) * tree.similarity, 9)).cast(
        "int"
    )
    constant_positions = F.filter(
        "common", lambda slot: 2 * slot["support"] > F.col("backbone")
    )["at"]
    variable_positions = F.array_except(
        F.sequence(F.lit(0), F.size(tokens) - 1), constant_positions
    )
    template_tokens = F.concat(
        F.transform(
            constant_positions,
            lambda pos: F.struct(pos.alias("at"), tokens[pos].alias("token")),
        ),
        F.transform(
            variable_positions,
            lambda pos: F.struct(pos.alias("at"), F.lit(WILDCARD).alias("token")),
        ),
    )
    template = F.array_join(F.sort_array(template_tokens)["token"], " ")
    template_with_letters = let(
        template, lambda text: F.when(text.rlike(r"\p{L}"), text)
    )
    return (
        shapes.join(support_by_shape, ["leaf", "shape"])
        .withColumn("backbone", F.try_element_at("common.support", min_matching_tokens))
        .filter("backbone IS NOT NULL")
        .select(
            "leaf",
            "shape",
            F.coalesce(template_with_letters, F.array_join(tokens, " ")).alias(
                "template"
            ),
        )
    )
