"""Chat formatting: conversations as training text with a loss mask.

A turn is written as ``### role: text</turn>`` and a newline.  Neighbouring
turns of one role share one header and are parted by ``\\p``.  Inside texts a
backslash becomes ``\\s``, the turn end ``\\e`` and a role header's ``### ``
``\\h``, and inside roles a colon becomes ``\\c``; as every backslash of the
output is then followed by one of these letters, the original turns can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>"
HEADER = "### "
PART = "\\p"


def escape(text: Column) -> Column:
    """Text with the template's control strings replaced; see the module's description."""
    text = F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit(TURN_END), F.lit("\\e"))
    return F.regexp_replace(text, r"### (?=\S*: )", r"\\h")


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit(":"), F.lit("\\c"))


def unescape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\c"), F.lit(":"))
    text = F.replace(F.replace(text, F.lit("\\h"), F.lit(HEADER)), F.lit("\\e"), F.lit(TURN_END))
    return F.replace(text, F.lit("\\s"), F.lit("\\"))


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``segments``
    cuts ``formatted`` into pieces of ``text`` that count in the ``loss`` (what
    the trained role said) or don't (all else).  Turns are put in order of
    ``turn`` (nulls first), then role and text; repeated rows stay.  Null roles
    and texts count as empty.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    count = F.size("turns")
    role_at = lambda i: F.element_at("turns", i)["role"]
    starts = F.filter(F.sequence(F.lit(1), count), lambda i: (i == 1) | (role_at(i) != role_at(F.greatest(i - 1, F.lit(1)))))
    chats = chats.withColumn("starts", starts)

    def merged(start: Column, k: Column) -> Column:
        """One run of same-role turns: its header, its texts and what parts them, and its end."""
        after = F.coalesce(F.get("starts", k + 1), count + 1)
        said = F.slice("turns", start, after - start)
        trained = role_at(start) == trained_role
        plain = lambda text: F.array(F.struct(text.alias("text"), F.lit(False).alias("loss")))
        texts = F.flatten(F.transform(said, lambda t, i: F.concat(
            F.when(i > 0, plain(F.lit(PART))).otherwise(F.slice(plain(F.lit("")), 1, 0)),
            F.array(F.struct(escape(t["text"]).alias("text"), trained.alias("loss"))))))
        return F.concat(plain(F.concat(F.lit(HEADER), escape_role(role_at(start)), F.lit(": "))), texts,
                        plain(F.lit(TURN_END + "\n")))

    chats = chats.select("conv_id", F.flatten(F.transform("starts", merged)).alias("segments"))
    return chats.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_back(chats: DataFrame) -> DataFrame:
    """``conv_id``, the ``turns`` (role, text) parsed from ``formatted``, ``loss_text`` and ``formatted_chars``.

    ``loss_text`` is all text under the loss mask, unescaped.
    """
    runs = F.filter(F.split("formatted", TURN_END + "\n"), lambda run: run != "")

    def parsed(run: Column) -> Column:
        role = F.regexp_extract(run, r"(?s)\A### (.*?): ", 1)
        said = F.substr(run, F.length(role) + len(HEADER) + 3)
        return F.transform(F.split(said, r"\\p"), lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    spoken = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return chats.select("conv_id", F.flatten(F.transform(runs, parsed)).alias("turns"),
                        F.array_join(spoken, "").alias("loss_text"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and hashes of what can be read back from formatted conversations.

    ``turns_sha256`` covers role, newline, text, newline of every turn and
    ``loss_sha256`` the text under the loss mask; two formats that keep the
    same turns agree in both.
    """
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(chats).select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                                   F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
                                   F.length("loss_text").cast("long").alias("loss_chars"),
                                   F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
