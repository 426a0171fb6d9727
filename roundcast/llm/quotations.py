"""Convert email and forum messages to chats by reconstructing threads from quoted text.

A reply quotes its parent with a '>' prefix, and older messages at deeper quote levels.
These quotes are enough to link the messages, and are stripped as noise once threads are ordered.
All logic is implemented with DataFrame expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundcast.llm.documents import make_temp_column_name, text_bytes, with_fields
from roundcast.operators.lookup import (
    join_lookup,
    measure_and_join_lookup,
    measure_table_bytes,
)
from roundcast.operators.ordered import (
    BLOCK,
    with_position,
    with_previous,
    with_range_blocks,
)
from roundcast.sources.scratch import stage

MESSAGES_PER_CHAT = 1000
# Up to this frequency, a quote is joined to every message containing it. Does not affect results.
MAX_RARE_PASSAGE_FREQUENCY = 8

_MATCH_COLUMNS = ("message", "parent", "passage", "length")
_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[ \t>]*"
# Matches the end of an attribution line ("... wrote:") in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?iu)(wrote|writes|schrieb[^:]{0,200}|a écrit|escribió)\s*:\s*$"
)
# Matches consecutive lines at one quote level, each normalised to its prefix, a space and its text.
_PARAGRAPH_PATTERN = r"(?md)^(>*) .*(?:\n\1 .*)*+"


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote ``level`` and ``body``, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("body"),
        )

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            next_line = F.get(lines, i + 1)
            quoted = F.when(
                F.trim(next_line["body"]) == "", F.get(lines, i + 2)
            ).otherwise(next_line)
            is_deeper = F.coalesce(quoted["level"], F.lit(0)) > line["level"]
            return is_deeper & line["body"].rlike(_ATTRIBUTION_PATTERN)

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    parsed = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parse_line)
    return F.transform(F.array(parsed), drop_attributions)[0]


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines, attribution lines and surrounding whitespace from a message."""
    unquoted_lines = F.filter(_parse_lines(text), lambda line: line["level"] == 0)[
        "body"
    ]
    return F.btrim(F.array_join(unquoted_lines, "\n"), F.lit(" \t\n"))


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Return the ``level``, ``length`` and ``digest`` of each lowercased paragraph and line.

    Paragraphs still match after rewrapping, and lines still match when a quote is trimmed.
    """

    def normalise_line(line: Column) -> Column:
        words = F.trim(F.regexp_replace(F.lower(line["body"]), r"(?U)\s+", " "))
        prefixed = F.concat(F.repeat(F.lit(">"), line["level"]), F.lit(" "), words)
        return F.when(words != "", prefixed).otherwise("")

    lines, passage = F.col("lines"), F.col("passage")
    paragraphs = F.regexp_extract_all(
        F.array_join(lines, "\n"), F.lit(_PARAGRAPH_PATTERN), 0
    )
    line_prefix = F.concat(F.lit("\n"), F.substring_index(passage, " ", 1))
    words = F.replace(F.concat(F.lit("\n"), passage), line_prefix)
    return (
        messages.select(
            "message",
            F.transform(_parse_lines(F.col("text")), normalise_line).alias("lines"),
        )
        .select("message", F.explode(F.array_union(paragraphs, lines)).alias("passage"))
        .filter(passage != "")
        .select(
            "message",
            (F.instr(passage, " ") - 1).alias("level"),
            F.length(words).alias("length"),
            F.xxhash64("message.scope", words).alias("digest"),
        )
        .distinct()
    )


def _with_passage_key(passages: DataFrame) -> DataFrame:
    """Build the ``passage`` join key from the scope, text digest and quote level."""
    passage_key = F.struct("message.scope", "digest", "level").alias("passage")
    return passages.select("message", passage_key, "length")


def _find_quoted_passages(passages: DataFrame, passage_stats: DataFrame) -> DataFrame:
    """Return quoted passages found in an earlier message, keyed by their level in the parent."""
    n_bytes = measure_table_bytes(passage_stats)

    def filter_previously_seen(quotes: DataFrame) -> DataFrame:
        return join_lookup(quotes, passage_stats, ["passage"], n_bytes).filter(
            "first < message"
        )

    quotes = passages.filter("level > 0")
    unquoted_key = F.struct("message.scope", "digest", F.lit(0).alias("level"))
    outermost_levels = (
        filter_previously_seen(quotes.withColumn("passage", unquoted_key))
        .groupBy("message")
        .agg(F.min("level").alias("outermost"))
    )
    rebased = quotes.join(outermost_levels, "message").withColumn(
        "level", F.expr("level - outermost")
    )
    return filter_previously_seen(_with_passage_key(rebased.filter("level >= 0")))


def _match_passages(
    candidates: DataFrame, quotes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the passages that a ``message`` quotes and its candidate ``parent`` contains."""
    parent_passages = sources.select(F.col("message").alias("parent"), "passage")
    candidate_quotes = candidates.distinct().join(quotes, "message")
    return candidate_quotes.join(
        parent_passages, ["parent", "passage"], "left_semi"
    ).select(*_MATCH_COLUMNS)


def _score_candidates(matches: DataFrame, *keys: str) -> DataFrame:
    """Sum the quoted length per level into a ``score`` in which inner levels only break ties."""
    level_totals = matches.groupBy(*keys, "passage.level").agg(
        F.sum("length").alias("length")
    )
    entry = F.struct((-F.col("level")).alias("rank"), "length")
    return level_totals.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("score")
    )


def _select_best_candidates(scores: DataFrame) -> DataFrame:
    best = F.max(F.struct("score", "parent")).alias("best")
    return scores.groupBy("message").agg(best).select("message", "best.*")


def _prune_common_passages(common_quotes: DataFrame, best: DataFrame) -> DataFrame:
    """Prefix-filter each reply's common passages against its ``best`` score so far.

    The most frequent passages are dropped while their cumulative length is below that score.
    A candidate with no rare passages must contain one of the remaining ones to tie or win.
    """
    upper_bounds = _score_candidates(common_quotes, "message").withColumnRenamed(
        "score", "reach"
    )
    unresolved = best.join(upper_bounds, "message").filter("reach >= score")
    cumulative_window = Window.partitionBy("message").orderBy(
        F.desc("n_holders"), "passage"
    )
    return (
        common_quotes.filter("passage.level = 0")
        .join(unresolved, "message")
        .withColumn("together", F.sum("length").over(cumulative_window))
        .filter(F.col("together") >= F.col("score")[0]["length"])
        .select("message", "passage")
    )


def _find_latest_sources(quotes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find earlier messages containing the quotes, keeping the latest per distinct passage set."""
    passage_set = F.sort_array(
        F.collect_list(F.struct("passage.digest", "passage.level"))
    )
    digests = sources.groupBy("message").agg(
        F.md5(F.to_json(passage_set)).alias("contents")
    )
    signature = F.struct("message.scope", "contents").alias("kind")
    signatures = stage(digests.select("message", signature), "kinds")
    inverted_index = (
        sources.join(signatures, "message").select("passage", "kind").distinct()
    )
    query_rows = (
        quotes.join(inverted_index, "passage").select("message", "kind").distinct()
    )
    source_rows = signatures.withColumn("holder", F.col("message"))
    # Query rows have a null holder and sort first, so a message cannot match its own source row.
    timeline = source_rows.unionByName(query_rows, allowMissingColumns=True)
    order = ["message", "holder"]
    timeline = stage(with_range_blocks(timeline, "kind", *order), "holdings")
    return (
        with_previous(timeline, ["kind"], order, "holder", F.col(BLOCK))
        .filter("holder IS NULL AND previous IS NOT NULL")
        .select("message", F.col("previous").alias("parent"))
    )


def _find_parents(passages: DataFrame) -> DataFrame:
    """Find each reply's ``parent``, with the same result as comparing it to every earlier message.

    Every message containing a rare quoted passage is a candidate, and is also scored on the common
    passages. This resolves most replies. The rest are compared with one message per distinct set
    of common passages that could still win, regardless of how many messages share that set.
    """
    sources = _with_passage_key(passages)
    aggregations = F.count("*").alias("n_holders"), F.min("message").alias("first")
    passage_stats = stage(sources.groupBy("passage").agg(*aggregations), "holders")
    quotes = stage(_find_quoted_passages(passages, passage_stats), "sought")
    is_common = F.col("n_holders") > MAX_RARE_PASSAGE_FREQUENCY
    common_quotes = quotes.filter(is_common)

    unique_matches = quotes.filter("n_holders = 1").withColumnRenamed("first", "parent")
    shared = measure_and_join_lookup(
        sources, passage_stats.filter("n_holders > 1").drop("first"), ["passage"]
    )
    shared = stage(shared.filter("n_holders > 1"), "shared-passages")
    rare_sources = shared.filter(~is_common).select(
        F.col("message").alias("parent"), "passage"
    )
    rare_matches = (
        quotes.filter(~is_common)
        .join(rare_sources, "passage")
        .filter("parent < message")
    )
    matches = unique_matches.select(*_MATCH_COLUMNS).union(
        rare_matches.select(*_MATCH_COLUMNS)
    )
    if common_quotes.isEmpty():
        return _select_best_candidates(
            _score_candidates(matches, "message", "parent")
        ).drop("score")

    sources = shared.filter(is_common)
    rarest_source = F.min(F.struct("passage.level", "n_holders", "first"))["first"]
    candidates = matches.select("message", "parent").union(
        common_quotes.groupBy("message").agg(rarest_source)
    )
    matches = matches.union(_match_passages(candidates, common_quotes, sources))
    best = stage(
        _select_best_candidates(_score_candidates(matches, "message", "parent")),
        "best-parents",
    )
    extra_candidates = _find_latest_sources(
        _prune_common_passages(common_quotes, best), sources
    )
    scores = _score_candidates(
        _match_passages(extra_candidates, common_quotes, sources), "message", "parent"
    )
    return _select_best_candidates(best.unionByName(scores)).drop("score")


def _with_roots(replies: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` by pointer jumping, doubling the resolved depth on each pass."""
    replies = stage(
        replies.withColumns({"root": F.col("parent"), "depth": F.lit(1)}), "replies"
    )
    n_bytes = measure_table_bytes(replies)
    max_depth = 1
    while not replies.filter(F.col("depth") == max_depth).isEmpty():
        ancestors = replies.select("message", "root", "depth").toDF(
            "root", "next_root", "steps"
        )
        updates = {
            "root": F.coalesce("next_root", "root"),
            "depth": F.col("depth") + F.coalesce("steps", F.lit(0)),
        }
        joined = join_lookup(replies, ancestors, ["root"], n_bytes).withColumns(updates)
        replies = stage(joined.select(*replies.columns), "replies")
        max_depth = 2 * max_depth
    return replies


def with_threads(
    messages: DataFrame, order_cols: Sequence[str], scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Link each message to the one quoted in its ``text``, and rank each thread in reply order.

    ``order_cols`` define the message order, with nulls first and ties broken by a hash of the text.
    Messages are only linked within the same ``scope_cols`` values, such as a mailing list. A
    reply's parent is the earlier message whose unquoted text it quotes most, at the outermost quote
    level with any match. A passage counts towards every message containing it. Ties go to the
    message whose quotes best match the reply's nested quotes, level by level, then to the latest.
    Adds these columns:

    - ``own_text``: see `strip_quotes`; empty for a null text;
    - ``parent``, ``root``: structs of ``scope``, ``order`` and a text hash; a root has no parent;
    - ``depth``, ``position``: distance from the root, and rank in the thread by depth, then order.

    All rows are preserved. Rows with the same scope, order and text are treated as one message and
    get the same values.
    """
    if not order_cols:
        raise ValueError("at least one column must give the order of the messages")
    message_key = F.struct(
        (F.struct(*scope_cols) if scope_cols else F.lit(0)).alias("scope"),
        F.struct(*order_cols).alias("order"),
        F.xxhash64(text_bytes()).alias("content"),
    )
    keyed = messages.select(message_key.alias("message"), "text")
    replies = _with_roots(_find_parents(stage(_extract_passages(keyed), "passages")))
    threaded = (
        keyed.select("message")
        .distinct()
        .join(replies, "message", "left")
        .withColumn("root", F.coalesce("root", "message"))
        .fillna({"depth": 0})
    )
    key_col = make_temp_column_name()
    thread_col = make_temp_column_name()
    positions = with_position(
        threaded, ["root"], ["depth", "message"], "position"
    ).select(
        F.col("message").alias(key_col),
        F.struct("parent", "root", "depth", "position").alias(thread_col),
    )
    stripped = messages.withColumns(
        {key_col: message_key, "own_text": strip_quotes(F.col("text"))}
    )
    return with_fields(stripped.join(positions, key_col), F.col(thread_col)).drop(
        key_col, thread_col
    )


def threads_to_chats(
    threads: DataFrame, role_col: str, max_messages: int = MESSAGES_PER_CHAT
) -> DataFrame:
    """Group `with_threads` output into ``root``, ``part`` and ``messages`` of role and content.

    Threads longer than ``max_messages`` are split into parts to bound row size without data loss.
    Rows are deduplicated, and messages with no unquoted text are dropped.
    """
    turn = F.struct(F.col(role_col).alias("role"), F.col("own_text").alias("content"))
    sorted_turns = F.sort_array(F.collect_set(F.struct("position", turn.alias("turn"))))
    return (
        threads.filter(F.col("own_text") != "")
        .groupBy("root", F.expr(f"position div {max_messages}").alias("part"))
        .agg(sorted_turns["turn"].alias("messages"))
    )
