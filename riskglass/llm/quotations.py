"""Reconstruct conversations from threads of quoted replies, using only SQL expressions.

In email and forum threads, quotes identify the message being replied to and are redundant once that
link is known. Quoted passages are normalised, hashed and joined to the earlier message they came
from. The replies then form a tree in which each branch is a conversation.

A message is a row of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
Messages are grouped into threads by ``conv_id``, with null treated as a regular id. Threads are
ordered by ``turn``, nulls last, with a hash as the tie-breaker. Rows are deduplicated, null text is
treated as empty, text is never truncated, and empty input gives an empty result. Threads may be of
any size, as a whole thread never has to fit in one task or one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskglass.llm.documents import compute_once, let, null_to_empty
from riskglass.llm.scratch import ScratchSpace, materialise
from riskglass.operators.ordered import running_totals

MARKERS = r"^[ \t]*>[> \t]*"
ATTRIBUTION = r"(?iU)\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^\n]{0,80}:\s*$"
CODE_FENCE = r"\n(?=```)"
# Matches everything except letters, digits, spaces, line feeds and sentence-ending full stops.
NOISE = r"[^a-z \n\p{L}\p{N}](?:(?<!\.)|(?!\s))"
SENTENCE_MARKS = {"\n\n": ".\n", "!": ".", "?": "."}
# Minimum matched fraction needed to link a quote level, so a stray "Thanks." creates no link.
LEAST_SHARE_FOUND = 0.25
OPEN_TURN = "<|im_start|>"
CLOSE_TURN = "<|im_end|>"
UNKNOWN_ROLE = "unknown"
MESSAGE = ["thread", "position"]
# Maximum number of a thread's messages per window partition. Does not affect results.
WINDOW_MESSAGES = 4096


def link_replies(messages: DataFrame) -> DataFrame:
    """Strip quotes from each message and add its thread ``position`` and ``parent`` position.

    ``quotes`` lists, for each matched quote level, the position of the message where most of its
    text originated. The parent is the source of the shallowest matched level, so a reply to a
    missing message links to the nearest known ancestor. Without a linked quote, the parent defaults
    to the previous message. Quotes may be re-wrapped or trimmed to whole sentences or lines, and may
    differ in case and punctuation. Attribution lines such as "Ann wrote:" are removed with their
    quote. Fenced code is not treated as a quote.
    """
    with ScratchSpace() as scratch:
        contents, links = _build_reply_links(messages, scratch)
        linked_df = links.join(contents, "row_no")
        return materialise(
            linked_df.select("thread.conv_id", "position", "said.*", "parent", "quotes")
        ).rows


def build_conversations(messages: DataFrame, max_messages: int = 1000) -> DataFrame:
    """Return one row per conversation, a chain of replies as defined by ``link_replies``.

    A message's first reply continues its conversation. Each later reply starts a new one, with the
    parent message prepended. ``branch`` is the position of the opening reply. Conversations are
    split into a new ``part`` every ``max_messages`` messages. Each row has ``messages``, an array of
    (turn, role, text) structs, and ``text``, the same messages rendered as ChatML. In ``text``, null
    roles become "unknown" and turn markers inside a message are escaped.
    """
    with ScratchSpace() as scratch:
        contents, links = _build_reply_links(messages, scratch)
        quote_flags = links.selectExpr(
            *MESSAGE, "row_no", "size(quotes) > 0 AS quoting"
        )
        branch_steps = _places(links.select(*MESSAGE, "parent"), scratch).join(
            quote_flags, MESSAGE
        )
        sorted_messages = F.sort_array(F.collect_list(F.struct("step", "said")))["said"]
        conversations = materialise(
            branch_steps.join(contents, "row_no")
            .groupBy(
                "thread", "branch", F.floor(F.col("step") / max_messages).alias("part")
            )
            .agg(
                sorted_messages.alias("messages"),
                F.count_if("quoting").alias("n_quoting"),
            )
        ).rows
    return conversations.select(
        "thread.conv_id",
        "branch",
        "part",
        F.size("messages").cast("long").alias("n_messages"),
        "n_quoting",
        "messages",
        F.array_join(F.transform("messages", _format_turn), "\n").alias("text"),
    )


def _build_reply_links(
    messages: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return message contents and the distinct messages' reply links, both keyed by ``row_no``."""
    parsed_df = scratch.keep(
        _parsed(messages).withColumn("row_no", F.monotonically_increasing_id())
    )
    with ScratchSpace() as local_scratch:
        positions = local_scratch.keep(_assign_thread_positions(parsed_df))
        passages = local_scratch.keep(
            parsed_df.select("row_no", "passages").join(positions, "row_no")
        )
        quotes = local_scratch.keep(
            _resolve_quote_sources(
                passages.select(*MESSAGE, F.inline("passages")), local_scratch
            )
        )
        links = positions.join(quotes, MESSAGE, "left").selectExpr(
            *MESSAGE,
            "row_no",
            "coalesce(quotes[0].source, nullif(position - 1, 0)) AS parent",
            "coalesce(quotes, array()) AS quotes",
        )
        return parsed_df.selectExpr(
            "row_no", "struct(turn, role, text) AS said"
        ), scratch.keep(links)


def _assign_thread_positions(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate messages, keeping the lowest ``row_no``, and assign each a thread ``position``."""
    sort_keys = [F.col("turn").asc_nulls_last(), "digest"]
    deduplicated_df = parsed_df.groupBy("thread", "turn", "digest").agg(
        F.min("row_no").alias("row_no")
    )
    numbered_df = running_totals(
        deduplicated_df.withColumn("one", F.lit(1)), ["thread"], sort_keys, ["one"]
    )
    return numbered_df.selectExpr("row_no", "thread", "running_one AS position")


def _resolve_quote_sources(passages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``quotes`` for each message that has at least one quote with a known source."""
    first_occurrences = scratch.keep(
        passages.filter("level = 0")
        .groupBy("thread", "hash")
        .agg(F.min("position").alias("author"))
    )
    source = F.when(F.col("author") < F.col("position"), F.col("author"))
    matched_chars = F.when(F.col("source").isNotNull(), F.col("chars"))
    return (
        passages.filter("level > 0")
        .join(first_occurrences, ["thread", "hash"], "left")
        .groupBy(*MESSAGE, "level", source.alias("source"))
        .agg(F.sum("chars").alias("chars"))
        .groupBy(*MESSAGE, "level")
        .agg(
            F.max(F.struct(matched_chars, "source"))["source"].alias("source"),
            (F.sum(matched_chars) / F.sum("chars")).alias("share"),
        )
        .filter(F.col("share") >= LEAST_SHARE_FOUND)
        .groupBy(*MESSAGE)
        .agg(F.sort_array(F.collect_list(F.struct("level", "source"))).alias("quotes"))
    )


def _parsed(messages: DataFrame) -> DataFrame:
    """Parse messages into unquoted ``text`` and hashed ``passages`` per quote level (0 = unquoted)."""
    raw_df = messages.select(
        F.struct("conv_id").alias("thread"),
        "turn",
        "role",
        F.xxhash64(F.isnull("role"), "role", null_to_empty("text")).alias("digest"),
        null_to_empty("text").alias("raw"),
    )

    def extract_passages(level: Column) -> Column:
        bodies = F.transform(
            "lines", lambda line: F.when(line["level"] == level, line["body"])
        )
        return let(F.array_join(bodies, "\n", ""), lambda text: _passages(text, level))

    unquoted_text = F.array_join(
        F.filter("lines", lambda line: line["level"] == 0)["body"], "\n"
    )
    return compute_once(
        raw_df, lines=let(_parse_quoted_lines(F.col("raw")), _drop_attribution_lines)
    ).select(
        "thread",
        "turn",
        "role",
        "digest",
        F.btrim(unquoted_text, F.lit("\n")).alias("text"),
        F.flatten(F.transform(F.array_distinct("lines.level"), extract_passages)).alias(
            "passages"
        ),
    )


def _parse_quoted_lines(text: Column) -> Column:
    def parse_block(block: Column, index: Column) -> Column:
        def parse_block_line(line: Column) -> Column:
            markers = F.when(
                index % 2 == 0, F.regexp_extract(line, MARKERS, 0)
            ).otherwise("")
            return let(markers, lambda prefix: _parse_line(prefix, line))

        return F.transform(F.split(block, "\n"), parse_block_line)

    # Odd-indexed blocks are fenced code. Prepend a newline so a fence on the first line matches.
    blocks = F.split(
        F.concat(F.lit("\n"), F.replace(text, F.lit("\r\n"), F.lit("\n"))), CODE_FENCE
    )
    return F.flatten(F.transform(blocks, parse_block))


def _parse_line(markers: Column, line: Column) -> Column:
    return F.struct(
        F.length(F.translate(markers, " \t", "")).alias("level"),
        F.substr(line, F.length(markers) + 1).alias("body"),
    )


def _drop_attribution_lines(lines: Column) -> Column:
    def should_keep(line: Column, index: Column) -> Column:
        next_line = F.get(lines, index + 1)
        level_after_blank = F.when(
            next_line["body"] == "", F.get(lines, index + 2)["level"]
        )
        opens_quote = (
            F.greatest(next_line["level"], level_after_blank, F.lit(0)) > line["level"]
        )
        return ~(opens_quote & line["body"].rlike(ATTRIBUTION))

    return F.filter(lines, should_keep)


def _passages(text: Column, level: Column) -> Column:
    """Hash normalised sentences (robust to re-wrapping) and lines (for lists and code)."""
    for mark, full_stop in SENTENCE_MARKS.items():
        text = F.replace(text, F.lit(mark), F.lit(full_stop))
    normalised = F.replace(F.regexp_replace(F.lower(text), NOISE, ""), F.lit(" "))

    def split_passages(content: Column) -> Column:
        sentences = F.split(F.replace(content, F.lit("\n")), r"\.")
        return F.concat(sentences, F.split(F.replace(content, F.lit(".")), "\n"))

    return F.transform(
        F.array_distinct(F.array_remove(let(normalised, split_passages), "")),
        lambda passage: F.struct(
            level.alias("level"),
            F.xxhash64(passage).alias("hash"),
            F.length(passage).alias("chars"),
        ),
    )


def _places(replies: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign each message a ``branch`` and ``step``. A message at a fork gets one row per branch.

    Runs of consecutive replies are resolved together with a window function. The rest is resolved
    by pointer jumping, which doubles the distance covered along a branch on each iteration.
    """
    parent_keys = ["thread", "parent"]
    first_replies = scratch.keep(
        replies.groupBy(*parent_keys).agg(F.min("position").alias("eldest"))
    )
    bucket_window = Window.partitionBy(
        "thread", F.expr(f"position DIV {WINDOW_MESSAGES}")
    )
    is_run_start = F.expr(
        f"NOT parent <=> position - 1 OR position % {WINDOW_MESSAGES} = 0"
    )
    run_start = F.last(
        F.when(is_run_start, F.struct("position", "parent", "eldest")), ignorenulls=True
    )
    table = materialise(
        replies.join(first_replies, parent_keys, "left")
        .withColumn("opener", run_start.over(bucket_window.orderBy("position")))
        .withColumn("done", F.expr("NOT opener.position <=> opener.eldest"))
        .selectExpr(
            *MESSAGE,
            "if(done, opener.position, opener.parent) AS branch",
            "bigint(opener.parent IS NOT NULL) + position - opener.position AS step",
            "done",
            "parent",
        )
    )
    forks = table.rows.filter("branch = position AND parent IS NOT NULL")
    fork_parents = scratch.keep(
        forks.selectExpr("thread", "parent AS position", "branch", "0L AS step")
    )
    while not table.rows.filter("NOT done").isEmpty():
        with table as previous:
            pointers = previous.rows.drop("parent")
            ancestors = pointers.toDF("thread", "branch", "further", "more", "arrived")
            updated_pointers = (
                pointers.filter("NOT done")
                .join(ancestors, ["thread", "branch"])
                .selectExpr(*MESSAGE, "further", "step + more", "arrived")
            )
            table = materialise(pointers.filter("done").union(updated_pointers))
    return scratch.enter_context(table).rows.drop("done", "parent").union(fork_parents)


def _format_turn(message: Column) -> Column:
    role = F.coalesce(F.translate(message["role"], "\n", " "), F.lit(UNKNOWN_ROLE))
    content = F.concat(role, F.lit("\n"), message["text"])
    for marker in (OPEN_TURN, CLOSE_TURN):
        content = F.replace(content, F.lit(marker), F.lit(marker.replace("|", "¦")))
    return F.concat(F.lit(OPEN_TURN), content, F.lit(CLOSE_TURN))
