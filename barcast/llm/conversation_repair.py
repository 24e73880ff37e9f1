"""Cheapest repair of damaged conversations, solved once for all conversations that end alike.

A conversation is reduced to one letter per turn: who speaks and what is wrong. What is cheapest for the rest of
a conversation depends on these letters from there to the end only, so conversations are sorted from their ends
and share the states of an automaton built backwards. States that cost and read alike are one state, whichever
letters lead to the end from there.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.text import stored
from barcast.session import ship_code

WHITE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What a repaired conversation may go on with: (expected speaker, what comes after that speaker).
#: 0 at the start, 1 after a system turn, 2 after the user, 3 after the assistant; it may end in 0 and 3.
EXPECTED = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
ROLES = {"u": "user", "a": "assistant"}
#: At the end of a conversation: cheapest cost from each of the four positions, and the order of the edits' texts.
END = ((0, 10, 5, 0), (0, 2, 1, 0), ("", "II", "I", ""))


def turn_letters(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name each one's first fault, if it has one."""
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    content = [F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "text", "role")]
    initial, last = F.substring("role", 1, 1), F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    numbered = turns.withColumns(
        {
            "n": F.row_number().over(order),
            "pair": F.concat(F.substring(F.lag("role").over(order), 1, 1), initial),
            "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)),
        }
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", *content).orderBy("n")) > 1
    fault = F.when(last == "", "blank").when(seen, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    who = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    faulty = numbered.withColumn("fault", fault)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(who)).otherwise(who)
    return faulty.withColumn("letter", letter)


def summaries(letters: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: its counts of faults and its letters in a row."""
    rows = letters.select("conv_id", "turn", "n", "pair", "new_turn", "fault", "letter")
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").where("conv_id is not null"), allowMissingColumns=True)
    spelled = F.array_sort(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("n", "letter"))))
    span = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    return rows.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(spelled, lambda t: t["letter"]), "").alias("letters"),
    )


def earlier(letter: str, after: tuple) -> tuple[int, tuple]:
    """The automaton's state before ``letter``, given the one after it, and what it costs more than that one.

    A state holds, for each of the four positions: the cost above its cheapest one, the rank of the edits' text among
    the four, and the edits up to and with this turn, with the position they lead to.
    """
    costs, ranks = after[:2]
    found = []
    for place in range(4):
        options = []
        for inserts in range(3):
            ways = [("D", DELETE, place)]
            if letter != "d":
                who, extra = letter.lower(), TRUNCATED * letter.isupper()
                expected, then = EXPECTED[place]
                ways.append(("R", REROLE + extra, then))
                if who == expected:
                    ways.append(("K", extra, then))
                elif who == "s" and place == 0 and not inserts:
                    ways.append(("K", extra, 1))
            options += [(INSERT * inserts + cost + costs[to], "I" * inserts + edit, ranks[to], to) for edit, cost, to in ways]
            place = EXPECTED[place][1]
        found.append(min(options))
    least = min(cost for cost, *_ in found)
    texts = sorted({(edits, rank) for _, edits, rank, _ in found})
    return least, (
        tuple(cost - least for cost, *_ in found),
        tuple(texts.index((edits, rank)) for _, edits, rank, _ in found),
        tuple((edits, to) for _, edits, _, to in found),
    )


def cheapest_edits(backwards: list[str], known: dict):
    """(cost, edits) for each conversation given by its letters from the last to the first.

    Neighbours that share an ending share its states, so sorted conversations meet each ending once. ``known`` keeps
    the automaton's steps from one call to the next.
    """
    states, costs, previous = [END], [0], ""
    for letters in backwards:
        same, most = 0, min(len(letters), len(previous))
        while same < most and letters[same] == previous[same]:
            same += 1
        del states[same + 1 :], costs[same + 1 :]
        for letter in letters[same:]:
            step = letter, states[-1]
            if step not in known:
                known[step] = earlier(*step)
            more, state = known[step]
            states.append(state)
            costs.append(costs[-1] + more)
        edits, place = [], 0
        for state in reversed(states[1:]):
            text, place = state[2][place]
            edits.append(text)
        yield costs[-1] + states[-1][0][0], "".join(edits) + END[2][place]
        previous = letters


def _audits(batches):
    known = {}
    for batch in batches:
        found = list(cheapest_edits(batch["backwards"].to_pylist(), known))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())],
            [*batch.schema.names[:-1], "cost", "audit"],
        )


def audit_conversations(letters: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Counts of faults, lowest cost and edits of every conversation in ``turn_letters``."""
    found = summaries(letters, conversations).withColumn("backwards", F.reverse("letters")).drop("letters")
    found = stored(found, "conversation-letters")
    schema = ", ".join(f"{name} {kind}" for name, kind in found.dtypes[:-1]) + ", cost bigint, audit string"
    # The id splits conversations that read alike, however many there are.
    return found.repartitionByRange("backwards", "conv_id").sortWithinPartitions("backwards").mapInArrow(_audits, schema)


def _repaired(batches):
    """Apply each conversation's edits, which come before its turns, one turn after another."""
    edits, at, place, out = "", 0, 0, []

    def inserted():
        nonlocal at, place
        while at < len(edits) and edits[at] == "I":
            who, place = EXPECTED[place]
            at += 1
            out.append((conv, at, "I", ROLES[who], ""))

    for batch in batches:
        for conv, n, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "n", "role", "text")), strict=True):
            if n == 0:
                edits, at, place = text, 0, 0
            else:
                edit, at = edits[at], at + 1
                if edit == "K" and role[:1] == "s":
                    place = 1
                elif edit != "D":
                    who, place = EXPECTED[place]
                    role = role if edit == "K" else ROLES[who]
                if edit != "D":
                    out.append((conv, at, edit, role, text))
            inserted()
        columns = list(zip(*out, strict=True)) or [[]] * 5
        out = []
        kinds = [batch["conv_id"].type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["conv_id", "position", "edit", "role", "text"]
        )


def repaired_turns(letters: DataFrame, audits: DataFrame) -> DataFrame:
    """Rows (conv_id, position, edit, role, text): the repaired conversations, each in one partition and in order.

    ``position`` is the place of the turn's edit in the audit. A conversation streams through its task.
    """
    plan = audits.select("conv_id", F.lit(0).alias("n"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = plan.unionByName(letters.select("conv_id", "n", "role", "text")).repartition("conv_id")
    schema = f"conv_id {dict(letters.dtypes)['conv_id']}, position bigint, edit string, role string, text string"
    return rows.sortWithinPartitions("conv_id", "n").mapInArrow(_repaired, schema)


def _digests(batches):
    last, digest = None, None
    for batch in batches:
        done = []
        for conv, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text")), strict=True):
            if digest is None or conv != last:
                if digest is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch["conv_id"].type), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
        kind = batch["conv_id"].type
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text for every conversation of ``turns(conv_id, turn, role, text)``.

    A repaired conversation is empty, or the user and the assistant take turns, user first and assistant last, after
    at most one system turn. Keeping a turn (K) is free; giving it the other role (R) costs 1, deleting it (D) 2,
    inserting an empty one (I) 5. Blank turns and repeats of an earlier turn must go; a turn that doesn't end in a full
    stop, exclamation or question mark costs 5 more unless it goes. ``audit`` has the edits of the cheapest
    repair, the first by the alphabet if several cost the same.

    Turns without a number come first, then turns with the same number by role and text; null roles and texts are
    empty. ``gaps`` counts the numbers missing between the lowest and the highest, ``illegal`` the neighbours whose roles
    may not follow each other. ``conversations(conv_id)`` may name conversations that have no turns; they get zeros
    and an empty audit. Rows without a conversation are left out, other columns are ignored.
    """
    ship_code()
    letters = stored(turn_letters(turns), "turn-letters")
    audits = stored(audit_conversations(letters, conversations), "audits")
    digests = repaired_turns(letters, audits).mapInArrow(_digests, f"conv_id {dict(letters.dtypes)['conv_id']}, sha256 string")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return audits.join(digests, "conv_id", "left").select(*audits.columns, F.coalesce("sha256", nothing).alias("repaired_sha256"))
