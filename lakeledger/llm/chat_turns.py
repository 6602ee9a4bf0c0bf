"""Recover who speaks in chat transcripts and render the turns in one canonical form.

Transcripts name speakers in many ways, or not at all.  A hidden Markov model has the roles as states and observes each
line's speaker marker, whether it asks a question, and its length.  A recorded speaker is certain, one read from the text is
trusted but not blindly; what the other features say, and who speaks after whom, is learned by counting over all marked
lines.  The Viterbi path then gives the most likely roles of a transcript as a whole.  Recorded speakers that are neither
system, user nor assistant, such as tools, keep their names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from lakeledger.sources.tables import read_table, run_folder

ROLES = ("system", "user", "assistant")
#: Speaker markers of each role, lower-cased.
MARKERS = {"system": ("system", "instructions", "context"),
           "user": ("user", "human", "customer", "client", "question", "q", "prompter"),
           "assistant": ("assistant", "bot", "ai", "model", "agent", "answer", "a", "gpt")}
#: State of a line whose recorded speaker has none of these roles.
OTHER, STATES = len(ROLES), len(ROLES) + 1
MARKER = r"^\s*\W{0,3}([A-Za-z]{1,12})\W{0,2}:[*_]{0,2}"
#: A line break before a line that starts with a known marker.
NEXT_SPEAKER = rf"(?i)\n(?=\s*\W{{0,3}}(?:{'|'.join(name for names in MARKERS.values() for name in names)})\W{{0,2}}:)"
MARKER_TRUST = 0.98
LENGTHS = 6
FEATURES = 2 * LENGTHS
#: Turns decoded together.  A longer conversation is decoded in stretches that also see the ends of their neighbours.
STRETCH, CONTEXT = 4096, 32


def marked_role(recorded: Column, text: Column) -> Column:
    """The state that a line's marker names: the recorded speaker if there is one, else a leading 'Name:'.  -1 if none."""
    named = F.coalesce(recorded, F.lower(F.regexp_extract(text, MARKER, 1)))
    role = F.when(recorded.isNotNull(), OTHER).otherwise(-1)
    for i, name in enumerate(ROLES):
        role = F.when(named.isin(*MARKERS[name]), i).otherwise(role)
    return role


def line_feature(text: Column) -> Column:
    """Question or not, by power-of-four length."""
    length = F.least(F.floor(F.log2(F.length(text) + 1) / 2), F.lit(LENGTHS - 1)).cast("int")
    return F.coalesce(length + F.when(F.rtrim(text).endswith("?"), LENGTHS).otherwise(0), F.lit(0))


def learned(lines: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probabilities of the first role, of each next role, and of each line feature by role, from marked lines."""
    order = Window.partitionBy("conv", "stretch").orderBy("row", "turn", "part", "text")
    seen = (lines.where("not context").withColumn("before", F.coalesce(F.lag("marked").over(order), F.lit(STATES)))
            .where("marked >= 0").groupBy("before", "marked", "feature").count().collect())
    follows, features = np.ones((STATES + 1, STATES)), np.ones((STATES, FEATURES))
    for row in seen:
        features[row["marked"], row["feature"]] += row["count"]
        if row["before"] >= 0:
            follows[row["before"], row["marked"]] += row["count"]
    follows = np.log(follows / follows.sum(axis=1, keepdims=True))
    return follows[-1], follows[:-1], np.log(features / features.sum(axis=1, keepdims=True))


def viterbi(first: np.ndarray, follows: np.ndarray, emitted: np.ndarray) -> np.ndarray:
    """The most likely states of a sequence given log-probabilities; ``emitted`` has a row for each step."""
    best, came = first + emitted[0], np.zeros(emitted.shape, np.int64)
    for i in range(1, len(emitted)):
        paths = best[:, None] + follows
        came[i] = paths.argmax(axis=0)
        best = paths.max(axis=0) + emitted[i]
    path = np.zeros(len(emitted), np.int64)
    path[-1] = best.argmax()
    for i in range(len(emitted) - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


def in_stretches(lines: DataFrame) -> DataFrame:
    """``lines`` with ``row``, ``stretch`` and ``context``.  Conversations of up to STRETCH lines are one stretch; longer ones are
    sorted over many tasks and cut by number of lines, whatever their turns say."""
    spark, folder = lines.sparkSession, run_folder(lines.sparkSession, "chat-turns")
    lines.groupBy("conv").count().where(F.col("count") > STRETCH).select(F.col("conv").alias("long")).write.parquet(f"{folder}/long")
    long = F.broadcast(spark.read.parquet(f"{folder}/long"))
    is_long, order = F.col("conv").eqNullSafe(F.col("long")), ("conv", "turn", "part", "text", "tie")
    (lines.join(long, is_long, "left_semi").withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order)
     .sortWithinPartitions(*order).drop("tie").withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows").withColumn("cell", F.floor(F.col("row") / STRETCH))
    following = Window.partitionBy("of").orderBy("at")
    cells = (rows.groupBy(F.col("conv").alias("of"), F.col("cell").alias("at")).agg(F.min("row").alias("low"), F.max("row").alias("high"))
             .withColumns({"before": F.lag("at").over(following), "after": F.lead("at").over(following)}))
    places = F.array(F.struct(F.col("cell").alias("stretch"), F.lit(False).alias("context")),
                     F.struct(F.when(F.col("row") < F.col("low") + CONTEXT, F.col("before")).alias("stretch"), F.lit(True).alias("context")),
                     F.struct(F.when(F.col("row") > F.col("high") - CONTEXT, F.col("after")).alias("stretch"), F.lit(True).alias("context")))
    cut = (rows.join(F.broadcast(cells), F.col("conv").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("at")))
           .select(*lines.columns, "row", F.inline(F.filter(places, lambda place: place.stretch.isNotNull()))))
    none = F.lit(None).cast("long")
    return lines.join(long, is_long, "left_anti").select("*", none.alias("row"), none.alias("stretch"), F.lit(False).alias("context")).unionByName(cut)


def marker_scores() -> np.ndarray:
    """Log-probability of each state given what marks a line: nothing, a role named in the text, or a recorded state."""
    unmarked, named = np.zeros((1, STATES)), np.full((len(ROLES), STATES), np.log((1 - MARKER_TRUST) / (len(ROLES) - 1)))
    np.fill_diagonal(named, np.log(MARKER_TRUST))
    unmarked[:, OTHER] = named[:, OTHER] = -np.inf
    return np.concatenate((unmarked, named, np.where(np.eye(STATES, dtype=bool), 0.0, -np.inf)))


def canonical_turns(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", marker: str | None = "role",
                    text: str = "text") -> DataFrame:
    """(conv_id, turn, part, role, rendered) for every line.

    A text without a recorded speaker that holds several marked lines is a transcript of its own: each of them starts a
    new ``part``, counted from 0.  Joined in order, the ``rendered`` lines of a conversation are its canonical transcript: a
    header starts each change of speaker and an end mark closes it.  Markers that named the speaker aren't repeated in the
    text.  A NULL text is an empty line, a NULL turn comes first, equal turns are ordered by text, and repeated rows stay.
    Lines without a conversation id form one conversation.  An empty recorded speaker counts as none.
    """
    recorded = F.lower(F.trim(F.col(marker))) if marker else F.lit(None).cast("string")
    given = conversations.select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), F.coalesce(F.col(text), F.lit("")).alias("said"),
                                 F.when(recorded != "", recorded).alias("recorded"))
    parts = F.when(F.col("recorded").isNull(), F.split("said", NEXT_SPEAKER)).otherwise(F.array("said"))
    lines = in_stretches(given.select("conv", "turn", "recorded", F.posexplode(parts).alias("part", "text"))
                         .withColumns({"marked": marked_role(F.col("recorded"), F.col("text")), "feature": line_feature(F.col("text"))}))
    first, follows, features = learned(lines)
    by_marker = marker_scores()

    @F.arrow_udf(ArrayType(IntegerType()))
    def states(seen: pa.Array) -> pa.Array:
        paths = []
        for codes in seen:
            marked, feature = np.divmod(np.array(codes.as_py()), FEATURES)
            paths.append(viterbi(first, follows, by_marker[marked] + features.T[feature]))
        return pa.array(paths, pa.list_(pa.int32()))

    code = (F.col("marked") + 1 + F.when(F.col("recorded").isNotNull(), len(ROLES)).otherwise(0)) * FEATURES + F.col("feature")
    line = F.struct("row", "turn", "part", "text", "context", "recorded", "marked", code.alias("code"))
    told = lines.groupBy("conv", "stretch").agg(F.array_sort(F.collect_list(line)).alias("lines")).withColumn("states", states(F.col("lines.code")))

    def spoken(line: Column, state: Column) -> Column:
        role = F.when(state == OTHER, line.recorded).otherwise(F.get(F.array(*map(F.lit, ROLES)), state))
        named = line.recorded.isNull() & (line.marked == state)
        body = F.trim(F.when(named, F.regexp_replace(line.text, MARKER, "")).otherwise(line.text))
        return F.struct(line.turn.alias("turn"), line.part.alias("part"), line.context.alias("context"), role.alias("role"), body.alias("body"))

    told = told.select("conv", "stretch", F.filter(F.zip_with("lines", "states", spoken), lambda line: ~line.context).alias("own"))
    folder = run_folder(conversations.sparkSession, "chat-turns")
    told.where("stretch is not null").write.parquet(f"{folder}/told")
    cut = conversations.sparkSession.read.parquet(f"{folder}/told")
    following = Window.partitionBy("of").orderBy("at")
    ends = (cut.select(F.col("conv").alias("of"), F.col("stretch").alias("at"), F.get("own.role", F.lit(0)).alias("first"),
                       F.element_at("own.role", -1).alias("last"))
            .select("of", "at", F.lag("last").over(following).alias("before"), F.lead("first").over(following).alias("after")))
    cut = cut.join(F.broadcast(ends), F.col("conv").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at"))).select("conv", "own", "before", "after")
    none = F.lit(None).cast("string")
    told = told.where("stretch is null").select("conv", "own", none.alias("before"), none.alias("after")).unionByName(cut)

    told = told.select("conv", "before", "after", F.col("own.role").alias("roles"), F.posexplode("own").alias("i", "line"))
    role = F.col("line.role")
    before = F.when(F.col("i") == 0, F.col("before")).otherwise(F.get("roles", F.col("i") - 1))
    after = F.coalesce(F.get("roles", F.col("i") + 1), "after")
    rendered = F.concat(F.when(before.eqNullSafe(role), "").otherwise(F.concat(F.lit("<|"), role, F.lit("|>\n"))),
                        F.col("line.body"), F.lit("\n"), F.when(after.eqNullSafe(role), "").otherwise("<|end|>\n"))
    return told.select(F.col("conv").alias("conv_id"), "line.turn", "line.part", role.alias("role"), rendered.alias("rendered"))


def run_canonical_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations with recovered roles, rendered turn by turn."""
    return canonical_turns(read_table(spark, tables_dir, "conversations"))
