"""Training text from conversations: a turn template, token-budgeted windows and a loss mask.

Each turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``.  A control string inside a text or role gets a backslash
between ``<`` and ``|`` (one more if some are there), which reading back takes
out again, so any text survives and none can pose as a turn.

Long conversations are cut at turns.  Running sums of turn tokens tell how far
a window reaches; every window opens with the system turn and repeats a few
earlier turns as context.  Only assistant texts that no earlier window held
are under the loss mask, so each is learned once.

Defined results for odd input: null texts and roles are empty; turns are taken
in the order of ``turn`` (null first), then role and text, and repeated turns
all count; turns without a conversation id form one conversation; a turn
larger than the budget gets a window of its own and is not cut; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TOKEN_PATTERN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
# Tokens of a turn beside its text: the two marks, the role and line feeds.
TURN_TOKENS = 5


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    # A role ends at the first line feed, so its own are written as %0A.
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def word_count(text: Column) -> Column:
    """Runs of letters, digits or marks: the units a tokenizer starts from."""
    return F.regexp_count(text, F.lit(TOKEN_PATTERN))


def _numbered_turns(turns: DataFrame, budget: int, history_turns: int, history_tokens: int, tokens: Column) -> DataFrame:
    """Turns with running sums and, for each, what a window starting there would repeat and reach."""
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tokens", (tokens + TURN_TOKENS).cast("long"))
        .withColumn("head", F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n")))
        .withColumn("piece", F.concat("head", escape(F.col("text")), F.lit(TURN_END + "\n")))
        .withColumn("number", F.row_number().over(ordered))
        .withColumn("tokens_before", F.sum("tokens").over(running) - F.col("tokens"))
        .withColumn("chars_before", F.sum(F.length("piece")).over(running) - F.length("piece"))
        .withColumn("has_system", (F.first("role").over(whole) == "system") & (F.count("*").over(whole) > 1))
        .withColumn("system_tokens", F.when(F.col("has_system"), F.first("tokens").over(whole)).otherwise(0))
    )
    end = F.col("tokens_before") + F.col("tokens")
    repeated, origin = F.lit(0), F.col("tokens_before")
    for n in range(1, history_turns + 1):
        earlier = F.lag("tokens_before", n).over(ordered)
        fits = (
            (F.col("number") - n > F.col("has_system").cast("int"))
            & (F.col("tokens_before") - earlier <= history_tokens)
            & (end - earlier + F.col("system_tokens") <= budget)
        )
        repeated, origin = F.when(fits, n).otherwise(repeated), F.when(fits, earlier).otherwise(origin)
    return (
        rows.withColumn("repeated", repeated)
        .withColumn("reach", origin + budget - F.col("system_tokens"))
        .withColumn("ends_at", end)
    )


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 256,
    tokens: Column | None = None,
) -> DataFrame:
    """Windows of training text from rows ``conv_id, turn, role, text``.

    Returns ``conv_id, window, text, repeated, loss_spans``: ``repeated`` is
    the number of leading turns that earlier windows hold as well, and
    ``loss_spans`` are the 1-based character spans to learn from.  ``tokens``
    counts the tokens of ``text``; by default its words and marks.
    A conversation is gathered into one row, as its windows are cut in order.
    """
    counted = tokens if tokens is not None else word_count(F.col("text"))
    numbered = _numbered_turns(turns, budget, history_turns, history_tokens, counted)
    fields = ["number", "role", "head", "piece", "chars_before", "repeated", "reach", "ends_at"]
    gathered = numbered.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("turns"), F.first("has_system").cast("int").alias("system")
    )
    cuts = F.aggregate(
        F.slice("turns", F.col("system") + 1, F.size("turns")),
        F.struct(F.lit(-1).cast("long").alias("reach"), F.array().cast("array<int>").alias("starts")),
        lambda state, turn: F.when(
            turn["ends_at"] > state["reach"],
            F.struct(turn["reach"].alias("reach"), F.concat(state["starts"], F.array(turn["number"])).alias("starts")),
        ).otherwise(state),
    )["starts"]
    windows = gathered.withColumn("starts", cuts).select("conv_id", "turns", "system", "starts", F.posexplode("starts").alias("window", "start"))
    first = F.col("start") - F.element_at("turns", F.col("start"))["repeated"]
    after = F.coalesce(F.get("starts", F.col("window") + 1), F.size("turns") + 1)
    held = windows.select(
        "conv_id",
        "window",
        "start",
        "system",
        F.when(F.col("system") == 1, F.col("turns")[0]["piece"]).otherwise("").alias("opening"),
        (F.col("start") - first + F.when(F.col("window") > 0, F.col("system")).otherwise(0)).alias("repeated"),
        F.slice("turns", first, after - first).alias("turns"),
    )
    learned = F.filter("turns", lambda t: (t["number"] >= F.col("start")) & (t["role"] == "assistant"))
    spans = F.transform(
        learned,
        lambda t: F.struct(
            (F.length("opening") + t["chars_before"] - F.col("turns")[0]["chars_before"] + F.length(t["head"]) + 1)
            .cast("int")
            .alias("start"),
            (F.length(t["piece"]) - F.length(t["head"]) - len(TURN_END) - 1).alias("length"),
        ),
    )
    text = F.concat("opening", F.array_join(F.transform("turns", lambda t: t["piece"]), ""))
    return held.select("conv_id", "window", text.alias("text"), "repeated", spans.alias("loss_spans"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """Put conversations together again from ``format_conversations`` output.

    Returns ``conv_id, turns`` (role and text of every turn in order),
    ``learned`` (all text under the loss mask) and ``formatted_chars``.
    """
    parts = F.slice(F.split("text", r"<\|im_start\|>", -1), F.col("repeated") + 2, F.length("text") + 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(TURN_END) - 2)
        return F.struct(_unescape_role(role).alias("role"), unescape(body).alias("text"))

    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"], s["length"])))
    return (
        windows.select(
            "conv_id",
            F.struct("window", F.transform(parts, turn).alias("turns"), F.array_join(learned, "").alias("learned")).alias("held"),
            F.length("text").alias("chars"),
        )
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("held")).alias("held"), F.sum("chars").alias("formatted_chars"))
        .select(
            "conv_id",
            F.flatten("held.turns").alias("turns"),
            F.array_join("held.learned", "").alias("learned"),
            "formatted_chars",
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation and its learned text, taken from the formatted windows."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
