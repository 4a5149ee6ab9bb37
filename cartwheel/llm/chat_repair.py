"""Repairing damaged conversations by the cheapest edits.

A trainable conversation is an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Which edits lead there most
cheaply is a shortest path over four states, solved from the end backwards: a
vector of costs, one per state, is carried over each turn.

Long conversations are cut into chunks that many tasks work on at once. Each
chunk first guesses the costs at its end. A chunk is run again whenever the
chunk behind it turns out to start with other costs, until all agree up to a
constant; as small differences between states soon fade, this takes few passes.
The costs then tell, from the first turn on, which edit to make at each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import text as T
from cartwheel.llm.workspace import Workspace

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Turns and bytes of text after which a chunk ends.
CHUNK_TURNS, CHUNK_BYTES = 4096, 2**22

#: A state is what the repaired conversation ends with so far: nothing, a system, a user or an assistant turn.
#: From each one the state after a turn of the role that must or may follow.
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The state after the user or assistant turn that may follow.
SPOKEN = (2, 2, 3, 2)
#: Costs of ending a conversation in each state.
AT_END = (0, 2 * INSERT, INSERT, 0)
ROLES = {2: "user", 3: "assistant"}

#: A turn as the costs see it: its role's initial, whether it is cut off and whether it must go.
Turn = tuple[str, bool, bool]
Costs = tuple[int, ...]


@lru_cache(maxsize=None)
def costs_before(turn: Turn, after: Costs) -> Costs:
    """The least costs from each state before ``turn`` to the end, given those after it."""
    role, cut_off, must_go = turn
    out = [DELETE + c for c in after]
    if not must_go:
        for state, following in enumerate(FOLLOWING):
            kept = [after[following[role]]] if role in following else []
            out[state] = min(out[state], cut_off + min([*kept, REROLE + after[SPOKEN[state]]]))
    for _ in FOLLOWING:
        out = [min(c, INSERT + out[SPOKEN[state]]) for state, c in enumerate(out)]
    return tuple(out)


@lru_cache(maxsize=None)
def relative(costs: Costs) -> Costs:
    """The costs above the lowest one: equal for vectors that differ only by a constant."""
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=None)
def edits(turn: Turn, after: Costs, state: int) -> tuple[str, int, int]:
    """The edits at ``turn`` on a cheapest path, their cost and the state after them.

    D(elete), I(nsert), K(eep) or R(erole); where several are as cheap, the
    first of them by the alphabet.
    """
    role, cut_off, must_go = turn
    before, done, cost = costs_before(turn, after), "", 0
    while True:
        least = before[state]
        if DELETE + after[state] == least:
            return done + "D", cost + DELETE, state
        if INSERT + before[SPOKEN[state]] == least:
            done, cost, state = done + "I", cost + INSERT, SPOKEN[state]
        elif role in FOLLOWING[state] and cut_off + after[FOLLOWING[state][role]] == least:
            return done + "K", cost + cut_off, FOLLOWING[state][role]
        else:
            return done + "R", cost + cut_off + REROLE, SPOKEN[state]


def _turns(codes: str) -> list[Turn]:
    return [(c.lower(), c.isupper(), False) if c != "-" else ("-", False, True) for c in codes]


def _backwards(codes: str, end: Costs) -> list[Costs]:
    """The costs after each turn of a chunk, and before it all, last to first."""
    out = [end]
    for turn in reversed(_turns(codes)):
        out.append(relative(costs_before(turn, out[-1])))
    return out


def _chunks(most_turns: int):
    """Join sorted turns of one conversation to chunks, numbered in their order over all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            convs, sizes = batch.column("conv_id").to_pylist(), batch.column("size").to_pylist()
            starts, held = [], 0
            for k, conv in enumerate(convs):
                if not starts or conv != convs[k - 1] or k - starts[-1] >= most_turns or held > CHUNK_BYTES:
                    starts.append(k)
                    held = 0
                held += sizes[k]
            bounds = pa.array([*starts, len(convs)], pa.int32())
            joined = [pa.ListArray.from_arrays(bounds, batch.column(c)) for c in ("role", "text", "copies")]
            codes = "".join(batch.column("code").to_pylist())
            initials = batch.column("initial").to_pylist()
            ends = [*starts[1:], len(convs)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id").take(pa.array(starts, pa.int64())),
                    pa.array(range(number, number + len(starts)), pa.int64()),
                    pa.array([codes[a:b] for a, b in zip(starts, ends, strict=True)], pa.string()),
                    pa.ListArray.from_arrays(bounds, pa.array(initials, pa.string())),
                    *joined,
                ],
                names=["conv_id", "at", "codes", "initials", "roles", "texts", "copies"],
            )
            number += len(starts)

    return run


def _starting_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("codes").to_pylist(), batch.column("end").to_pylist(), strict=True)
        start = pa.array([_backwards(codes, tuple(end))[-1] for codes, end in rows], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*batch.columns, start], names=[*batch.schema.names, "start"])


def _states_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state after each chunk, for each state before it."""
    for batch in batches:
        out = []
        for codes, end in zip(batch.column("codes").to_pylist(), batch.column("end").to_pylist(), strict=True):
            after, states = _backwards(codes, tuple(end))[-2::-1], range(len(FOLLOWING))
            for turn, costs in zip(_turns(codes), after, strict=True):
                states = [edits(turn, costs, s)[2] for s in states]
            out.append(list(states))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int32()))], names=[*batch.schema.names, "leads_to"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the cheapest edits to each chunk."""
    for batch in batches:
        out = [_edit(**row) for row in batch.select(["codes", "initials", "roles", "texts", "copies", "end", "state", "next_initial"]).to_pylist()]
        audit, cost, illegal, roles, texts = (list(x) for x in zip(*out, strict=True)) if out else ([], [], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id"),
                batch.column("at"),
                batch.column("several"),
                pa.array(audit, pa.string()),
                pa.array(cost, pa.int64()),
                pa.array(illegal, pa.int64()),
                pa.array(roles, pa.list_(pa.string())),
                pa.array(texts, pa.list_(pa.string())),
            ],
            names=["conv_id", "at", "several", "audit", "cost", "illegal", "roles", "texts"],
        )


def _edit(codes, initials, roles, texts, copies, end, state, next_initial):
    """Audit, cost, broken role pairs, and the roles and texts of the repaired chunk; an ``end`` of None is a conversation's."""
    after = _backwards(codes, tuple(end or AT_END))[-2::-1]
    audit, cost, out = [], 0, []
    for turn, costs, role, text, times in zip(_turns(codes), after, roles, texts, copies, strict=True):
        done, price, new_state = edits(turn, costs, state)
        for _ in range(done.count("I")):
            state = SPOKEN[state]
            out.append((ROLES[state], ""))
        if done[-1] != "D":
            out.append((role if done[-1] == "K" else ROLES[new_state], text))
        state = new_state
        # All copies of a turn but the first must go.
        audit.append(done + "D" * (times - 1))
        cost += price + DELETE * (times - 1)
    while end is None and AT_END[state]:
        state = SPOKEN[state]
        out.append((ROLES[state], ""))
        audit.append("I")
        cost += INSERT
    following = [*initials[1:], next_initial]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, following, strict=True) if b is not None)
    illegal += sum(copies) - len(copies)
    return "".join(audit), cost, illegal, [r for r, _ in out], [t for _, t in out]


def _end_of(chunks: DataFrame, space: Workspace) -> DataFrame:
    """For chunks with neighbours of the same conversation: the costs at the end and the state at the start.

    Returns at, end (null for a conversation's last chunk), state and next_initial.
    """
    order = "over (partition by conv_id order by at)"
    placed = chunks.selectExpr(
        "*", f"lead(initials[0]) {order} as next_initial", f"lead(at) {order} is null as last", f"lag(at) {order} is null as first"
    )
    placed = space.write(placed.where("not (first and last)").drop("initials", "first"), "neighbours")
    # Chunks in which all turns must go change no state. Turns missing at the end are inserted in the last one.
    live = placed.where("last or codes rlike '[^-]'").selectExpr("at", "codes", f"lead(at) {order} as next", f"lag(at) {order} as previous")
    live = space.write(live, "live")
    costs = F.array(*[F.lit(c) for c in AT_END]).cast("array<int>")
    schema = "at bigint, codes string, next bigint, end array<int>, start array<int>"
    guess = live.select("at", "codes", "next", costs.alias("end"))
    known, turn = space.write(guess.mapInArrow(_starting_costs, schema), "costs-0"), 0
    while True:
        behind = known.select(F.col("at").alias("next"), F.col("start").alias("found"))
        due = known.join(behind, "next", "left").withColumn("found", F.coalesce("found", costs))
        wrong = due.where("found != end").select("at", "codes", "next", F.col("found").alias("end"))
        again = space.write(wrong.mapInArrow(_starting_costs, schema), f"again-{turn}")
        if again.isEmpty():
            break
        turn += 1
        known = space.write(known.join(again, "at", "left_anti").union(again), f"costs-{turn}")
        space.drop(f"costs-{turn - 1}")

    moves = known.select("at", "codes", "end").mapInArrow(_states_after, "at bigint, codes string, end array<int>, leads_to array<int>")
    moves = space.write(moves.drop("codes").join(live.drop("codes"), "at").withColumn("state", F.lit(0)), "states-0")
    turn = 0
    while True:
        before = moves.select(F.col("at").alias("previous"), F.expr("leads_to[state]").alias("found"))
        found = moves.join(before, "previous", "left").withColumn("found", F.coalesce("found", F.lit(0)))
        if found.where("found != state").isEmpty():
            last = F.when(F.col("next").isNotNull(), F.col("end"))
            return placed.select("at", "next_initial").join(moves.select("at", last.alias("end"), "state"), "at", "left")
        turn += 1
        moves = space.write(found.withColumn("state", F.col("found")).select(moves.columns), f"states-{turn}")


def _marked(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies and their first fault."""
    rows = conversations.select(
        "conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    said = F.unhex(F.md5(F.concat_ws("\x00", "role", "text")))
    inked = F.rtrim("text", F.lit(T.BLANKS))
    rows = rows.select("*", said.alias("said"), (inked == "").alias("blank"), (~F.right(inked, F.lit(1)).isin(*".!?")).alias("cut_off"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    again = rows.groupBy("conv_id", "said").agg(F.min(place).alias("first"), F.count("*").alias("turns")).where("turns > 1")
    again = again.select(F.col("conv_id").alias("same_conv"), F.col("said").alias("same_said"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("same_conv")) & (F.col("said") == F.col("same_said"))
    repeated = F.coalesce(~place.eqNullSafe(F.col("first")), F.lit(False))
    return rows.join(again, same, "left").select(
        "conv_id", "turn", "role", "text", "copies", "said", "blank", "cut_off", (repeated & F.col("first").isNotNull()).alias("repeated")
    )


def edited(conversations: DataFrame, space: Workspace, chunk_turns: int) -> tuple[DataFrame, DataFrame]:
    """Faults per conversation, and its repaired turns in chunks numbered by ``at``.

    The chunks have audit, cost, illegal, roles and texts, and ``several`` tells
    whether their conversation has more than one.
    """
    marked = space.write(_marked(conversations), "turns")
    n = F.col("copies")
    count = lambda which, copies: F.sum(F.when(which, copies).otherwise(0))
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        count(F.col("blank"), n).alias("blank"),
        count(~F.col("blank"), F.when(F.col("repeated"), n).otherwise(n - 1)).alias("duplicate"),
        F.count_if(~F.col("blank") & ~F.col("repeated") & F.col("cut_off")).alias("truncated"),
    )
    initial = F.left("role", F.lit(1))
    plain = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("blank") | F.col("repeated"), "-").when(F.col("cut_off"), F.upper(plain)).otherwise(plain)
    order = ["conv_id", "turn", "role", "said"]
    turns = marked.select(*order, "text", "copies", initial.alias("initial"), code.alias("code"), F.octet_length("text").alias("size"))
    kind = marked.schema["conv_id"].dataType.simpleString()
    chunks = space.write(
        turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _chunks(chunk_turns),
            f"conv_id {kind}, at bigint, codes string, initials array<string>, roles array<string>, texts array<string>, copies array<bigint>",
        ),
        "chunks",
    )
    ends = _end_of(chunks.select("conv_id", "at", "codes", "initials"), space)
    solved = chunks.join(ends.withColumn("several", F.lit(True)), "at", "left")
    solved = solved.fillna({"state": 0, "several": False})
    schema = f"conv_id {kind}, at bigint, several boolean, audit string, cost bigint, illegal bigint, roles array<string>, texts array<string>"
    return faults, space.write(solved.mapInArrow(_edited, schema), "edited")


def repaired_turns(conversations: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The turns of the repaired conversations: conv_id, at and place (which order them), role and text.

    See :func:`audits` for the rules.
    """
    _, chunks = edited(conversations, Workspace(conversations.sparkSession, "chat-repair"), chunk_turns)
    turns = chunks.select("conv_id", "at", F.posexplode(F.arrays_zip("roles", "texts")))
    return turns.select("conv_id", "at", F.col("pos").alias("place"), F.col("col.roles").alias("role"), F.col("col.texts").alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the lines of sorted chunks conversation by conversation, holding one chunk at a time."""
    conv, digest, audit, lines = None, None, [], False
    names = ["conv_id", "audit", "repaired_sha256"]
    row = lambda: pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], names=names)
    for batch in batches:
        kind = batch.column("conv_id").type
        for new, done, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "lines")), strict=True):
            if digest is None or new != conv:
                if digest is not None:
                    yield row()
                conv, digest, audit, lines = new, hashlib.sha256(), [], False
            audit.append(done)
            if text:
                digest.update((("\n" if lines else "") + text).encode())
                lines = True
    if digest is not None:
        yield row()


def audits(conversations: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """What is wrong with each conversation, and the edits that repair it.

    ``conversations`` has conv_id, turn (a whole number), role and text; other
    columns are ignored. Turns are taken in order, null ones first, and those of
    the same number by role and then in a fixed order. Null roles and texts read
    as empty; rows without a conv_id are one conversation.

    Returns for each conv_id: ``gaps`` (numbers missing between the first and last
    turn); turns whose first fault is to be ``blank``, a ``duplicate`` of an earlier one
    or ``truncated`` (without an end mark); ``illegal`` (neighbours whose roles
    don't follow each other); ``cost`` and ``audit`` of the cheapest edits,
    as initials of Delete, Insert, Keep and Rerole, the first by the alphabet if
    several cost the same; and ``repaired_sha256``, a digest of the repaired lines
    ``role:text``. Blank and duplicate turns are always deleted.

    A conversation that is nothing but turns of unknown roles needs as many
    passes as it has chunks, as no turn settles who speaks.
    """
    spark = conversations.sparkSession
    faults, chunks = edited(conversations, Workspace(spark, "chat-repair"), chunk_turns)
    lines = F.array_join(F.zip_with("roles", "texts", lambda r, t: F.concat(r, F.lit(":"), t)), "\n")
    chunks = chunks.select("conv_id", "at", "several", "audit", "cost", "illegal", lines.alias("lines"))
    whole = chunks.where("not several").select("conv_id", "audit", F.sha2("lines", 256).alias("repaired_sha256"))
    kind = chunks.schema["conv_id"].dataType.simpleString()
    parts = chunks.where("several").select("conv_id", "at", "audit", "lines").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    joined = parts.mapInArrow(_digests, f"conv_id {kind}, audit string, repaired_sha256 string")
    sums = chunks.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    out = faults.unionByName(sums, True).unionByName(whole, True).unionByName(joined, True)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return out.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in names])
