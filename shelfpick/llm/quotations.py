"""Reconstruct chats from quotes in email and forum messages, using only native Spark expressions.

Each message is parsed into unquoted text and quoted passages at each quote level. Reply links come
from joining each quote to its source message on the hash of the normalised passage.
Thread sizes can be heavily skewed, so nothing is grouped or ordered by thread alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpick.llm.rows import sanitize_text
from shelfpick.operators.ranking import with_position
from shelfpick.sources.scratch import IterationCheckpoint, materialize

# Format string for one ChatML message, taking its role and content.
CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"
# Matches the end of an email client's quote attribution in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?iU)(\b(wrote|writes|a écrit|escribió)|\bschrieb\b.{0,80})\s?:\s*$"
)
_MESSAGES_PER_STRETCH = 1 << 16
_MESSAGE_KEY = ["thread", "sent", "digest"]


def link_replies(
    messages: DataFrame,
    follow_on: bool = False,
    thread_col: str = "conv_id",
    sent_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Find each message's parent and its position in a reply chain.

    A quoted passage is attributed to the latest earlier message in the thread that has it unquoted.
    The ``parent`` is the message with the most matched text at the shallowest matching quote level,
    so nested quotes can link past a missing message. With ``follow_on``, a message with no matched
    quotes is linked to the previous one. A chain follows each message's first reply; later replies
    start new chains. Returns ``thread``, ``sent``, ``role``, ``content`` (unquoted text),
    ``number``, ``parent``, ``conversation`` (the chain's first message number) and ``position``.

    A null thread is a regular thread, null times sort first, a null role becomes ``unknown`` and a
    null text is treated as empty. Ties in time are broken by a hash of role and text, and rows are
    deduplicated. Texts are never truncated. Other columns are not read.
    """
    role = F.coalesce(messages[role_col], F.lit(UNKNOWN_ROLE))
    parsed = messages.select(
        F.struct(messages[thread_col].alias("value")).alias("thread"),
        F.struct(messages[sent_col].alias("value")).alias("sent"),
        F.xxhash64(role, sanitize_text(messages[text_col])).alias("digest"),
        role.alias("role"),
        _parse_quote_levels(sanitize_text(messages[text_col])).alias("lines"),
    ).withColumn("lines", _drop_attributions(F.col("lines")))
    normalised = parsed.select(
        *_MESSAGE_KEY, F.transform("lines", _normalise_line).alias("lines")
    )
    hashed = normalised.select(
        *_MESSAGE_KEY, _extract_passages(F.col("lines")).alias("passages")
    ).distinct()
    numbered = with_position(hashed, _MESSAGE_KEY).withColumnRenamed(
        "position", "number"
    )
    links = materialize(_find_parents(numbered, follow_on))
    positions = (
        numbered.select(*_MESSAGE_KEY, "number")
        .join(links, "number", "left")
        .join(_compute_chain_positions(links), "number", "left")
    )
    unquoted = parsed.select(
        *_MESSAGE_KEY, "role", _extract_unquoted_text(F.col("lines")).alias("content")
    )
    return (
        unquoted.join(positions, _MESSAGE_KEY)
        .dropDuplicates(_MESSAGE_KEY)
        .selectExpr(
            "thread.value AS thread",
            "sent.value AS sent",
            "role",
            "content",
            "number",
            "parent",
            "coalesce(head, number) AS conversation",
            "coalesce(distance, 0) AS position",
        )
    )


def format_conversations(
    linked: DataFrame, template: str = CHATML_TEMPLATE, part_size: int = 128
) -> DataFrame:
    """Aggregate ``link_replies`` output into chats with a ``messages`` array and rendered ``text``.

    To bound row size, conversations are split into rows of up to ``part_size`` messages, numbered
    by ``part``. Every message appears in exactly one row, in reply order.
    """
    message = F.struct("position", "sent", "role", "content")
    rendered = F.transform(
        "messages", lambda msg: F.format_string(template, msg["role"], msg["content"])
    )
    return (
        linked.groupBy(
            "thread", "conversation", F.expr(f"position div {part_size:d} AS part")
        )
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
        .withColumn("text", F.array_join(rendered, ""))
    )


def _parse_quote_levels(text: Column) -> Column:
    """Return each line's raw text, quote level, and whether it is blank after the quote prefix."""

    def parse_line(line: Column) -> Column:
        prefix = F.regexp_extract(line, r"^[ \t>]*", 0)
        return F.struct(
            line.alias("text"),
            F.regexp_count(prefix, F.lit(">")).alias("level"),
            (F.octet_length(prefix) == F.octet_length(line)).alias("is_blank"),
        )

    return F.transform(F.split(text, r"\r\n|\r|\n"), parse_line)


def _drop_attributions(lines: Column) -> Column:
    """Drop lines like "Ann wrote:" that precede a deeper quote, allowing one blank line between."""

    def should_keep(window: Column) -> Column:
        line = window["0"]
        second = window["1"]
        third = window["2"]
        next_line = F.when(second["is_blank"], third).otherwise(second)
        is_before_quote = F.zeroifnull(next_line["level"]) > line["level"]
        return ~(is_before_quote & line["text"].rlike(_ATTRIBUTION_PATTERN))

    shifted = [
        F.slice(lines, shift + 1, F.size(lines)).alias(str(shift)) for shift in range(3)
    ]
    return F.filter(F.arrays_zip(*shifted), should_keep)["0"]


def _extract_unquoted_text(lines: Column) -> Column:
    unquoted = F.filter(lines, lambda line: line["level"] == 0)
    return F.btrim(F.array_join(unquoted["text"], "\n"), F.lit("\n"))


def _normalise_line(line: Column) -> Column:
    """Return a line's level and its lowercased ``words``, without quote prefix or whitespace."""
    words = F.lower(F.regexp_replace(line["text"], r"(?U)^[ \t>]+|\s+", ""))
    return F.struct(line["level"].alias("level"), words.alias("words"))


def _extract_passages(lines: Column) -> Column:
    """Return the quote level, hash and size of every line and paragraph.

    Lines match partial quotes, and paragraphs match rewrapped ones.
    """

    def prefix_with_level(line: Column) -> Column:
        return F.concat(F.lit("\n"), line["level"], F.lit(" "), line["words"])

    def to_paragraph_fragment(line: Column, prev_line: Column) -> Column:
        is_continuation = (line["level"] == prev_line["level"]) & (
            prev_line["words"] != ""
        )
        return F.when(is_continuation, line["words"]).otherwise(prefix_with_level(line))

    def hash_passage(passage: Column) -> Column:
        words = F.substring_index(passage, " ", -1)
        return F.struct(
            F.substring_index(passage, " ", 1).cast("int").alias("level"),
            F.xxhash64(words).alias("hash"),
            F.octet_length(words).alias("size"),
        )

    paragraphs = F.zip_with(
        lines, F.array_insert(lines, 1, F.lit(None)), to_paragraph_fragment
    )
    passages = F.split(
        F.array_join(F.concat(F.transform(lines, prefix_with_level), paragraphs), ""),
        "\n",
    )
    nonempty = F.filter(
        passages, lambda passage: (passage != "") & ~passage.endswith(" ")
    )
    return F.array_distinct(F.transform(nonempty, hash_passage))


def _find_parents(numbered: DataFrame, follow_on: bool) -> DataFrame:
    """Return the message ``number`` and ``parent`` of each reply."""
    candidates = (
        _match_quotes_to_sources(
            numbered.select("thread", "number", F.inline("passages"))
        )
        .groupBy("number", "level", "parent")
        .agg(F.sum("size").alias("size"))
        .selectExpr(
            "number", "struct(true AS quoted, -level AS nearness, size, parent) AS vote"
        )
    )
    if follow_on:
        has_previous = numbered.selectExpr("thread", "number + 1 AS number")
        candidates = candidates.union(
            numbered.join(has_previous, ["thread", "number"], "left_semi").selectExpr(
                "number",
                "struct(false AS quoted, 0 AS nearness, 0L AS size, number - 1 AS parent)",
            )
        )
    return candidates.groupBy("number").agg(F.max("vote")["parent"].alias("parent"))


def _match_quotes_to_sources(passages: DataFrame) -> DataFrame:
    """Join each quoted passage to its latest earlier source message, as ``parent``.

    A greeting can appear in every message and become a hot key. To avoid skew, the search runs
    within buckets of message numbers, and across buckets only over the last source in each.
    """
    passage_key = ["thread", "hash"]
    passages = passages.selectExpr(
        "*",
        f"number div {_MESSAGES_PER_STRETCH} AS stretch",
        "if(level = 0, number, null) AS writer",
    )

    def get_latest_source(partition_cols: list[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("writer").over(window.rangeBetween(Window.unboundedPreceding, -1))

    prior_bucket_sources = (
        passages.groupBy(*passage_key, "stretch")
        .agg(F.max("writer").alias("writer"))
        .select(
            *passage_key,
            "stretch",
            get_latest_source(passage_key, "stretch").alias("carried"),
        )
        .filter("carried IS NOT NULL")
    )
    return (
        passages.withColumn(
            "near", get_latest_source([*passage_key, "stretch"], "number")
        )
        .filter("level > 0")
        .join(prior_bucket_sources, [*passage_key, "stretch"], "left")
        .select(
            "number", "level", "size", F.coalesce("near", "carried").alias("parent")
        )
        .filter("parent IS NOT NULL")
    )


def _compute_chain_positions(links: DataFrame) -> DataFrame:
    """For each first reply, return the ``head`` of its chain and its ``distance`` from the head.

    Uses pointer jumping, which doubles the distance covered in each iteration. Chains do not
    branch, so no two active pointers target the same message and the joins have no hot key.
    """
    checkpoint = IterationCheckpoint()
    pointers = checkpoint.store(
        links.groupBy(F.col("parent").alias("head"))
        .agg(F.min("number").alias("number"))
        .selectExpr("number", "head", "1L AS distance", "false AS arrived")
    )
    while not (active := pointers.filter("NOT arrived")).isEmpty():
        next_hops = pointers.toDF("head", "next_head", "next_distance", "next_arrived")
        updated = active.join(next_hops, "head", "left").selectExpr(
            "number",
            "coalesce(next_head, head) AS head",
            "distance + coalesce(next_distance, 0) AS distance",
            "coalesce(next_arrived, true) AS arrived",
        )
        pointers = checkpoint.store(updated.union(pointers.filter("arrived")))
    return pointers.drop("arrived")
