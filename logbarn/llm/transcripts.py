"""Chat transcripts as plain text: who speaks, and one canonical form for all.

A hidden Markov model reads a transcript line by line.  Its states are the
roles, each once for the line that opens a turn and once for further lines;
what it sees of a line is the speaker marker and a few traits.  The most likely
states (Viterbi) give the turns, also where markers are missing or a line of an
answer merely looks like one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

ROLES = ("system", "user", "assistant")
#: Speaker names that stand for a role.
NAMES = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "model", "answer", "a"),
}
ROLE_OF = {name: role for role, names in NAMES.items() for name in names}
#: Chances of a marker on a line that opens a turn, and on a further line: of the own role, another role, another name.
OPENING = (0.85, 0.01, 0.05)
FURTHER = (0.001, 0.001, 0.02)
#: A state is twice the number of its role, plus 1 for further lines.
STATES = 2 * len(ROLES)
MARKER = re.compile(r"[ \t]{0,8}([#*\[(<|]{0,6}) ?([^\W\d_]{1,12})([\])|>*: ]{0,6})")
TURNS = ArrayType(StructType().add("role", "string").add("text", "string"))


def marker(line: str) -> tuple[str, int]:
    """The role (or ``name`` for other speakers, or ``none``) that a line's marker gives, and where the text after it starts."""
    found = MARKER.match(line)
    if found:
        before, name, after = found.groups()
        role = ROLE_OF.get(name.lower())
        bracketed = role and (before[:1] in ("[", "<") and after[:1] in ("]", "|", ">") or before[:1] == "#" and found.end() == len(line.rstrip()))
        if ":" in after or bracketed:
            return role or "name", found.end()
    return "none", 0


def traits(line: str, after_blank: bool) -> tuple[str, ...]:
    """Traits of a line's text, apart from its marker."""
    text = line.strip()
    return f"size {min(len(text).bit_length(), 12)}", f"end {text[-1:] if text[-1:] in ('?', '.', ':') else 'other'}", f"gap {after_blank}"


def _marker_chances() -> dict[str, np.ndarray]:
    chances = {}
    for seen in (*ROLES, "name", "none"):
        column = []
        for role in ROLES:
            for own, other, name in (OPENING, FURTHER):
                none = 1 - own - other * (len(ROLES) - 1) - name
                column.append({role: own, "name": name, "none": none}.get(seen, other))
        chances[seen] = np.log(column)
    return chances


class SpeakerModel:
    """Log chances of first states, moves between states, and line traits by state."""

    def __init__(self, starts: Counter, moves: Counter, seen: Counter) -> None:
        first = np.full(STATES, 1e-9)
        first[::2] = [starts[r] + 1 for r in ROLES]
        self.first = np.log(first / first.sum())
        after = np.array([[moves[a, b] + 0.1 for b in ROLES] for a in ROLES])
        after /= after.sum(axis=1, keepdims=True)
        change = np.full((STATES, STATES), 1e-9)
        for i in range(len(ROLES)):
            further, opened = seen[2 * i + 1, "lines"] + 1, seen[2 * i, "lines"] + 1
            stays = further / (further + opened)
            for state in (2 * i, 2 * i + 1):
                change[state, 2 * i + 1] = stays
                change[state, ::2] = (1 - stays) * after[i]
        self.moves = np.log(change)
        totals = np.array([seen[s, "lines"] for s in range(STATES)])
        names = {name for _, name in seen} - {"lines"}
        self.traits = {n: np.log((np.array([seen[s, n] for s in range(STATES)]) + 1) / (totals + 20)) for n in names}
        self.markers = _marker_chances()

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """Turns of a transcript; white space around a turn and its marker are left out, empty turns too."""
        if not text or text.isspace():
            return []
        lines = text.split("\n")
        marks, came, blank, best = [marker(x) for x in lines], [], False, None
        for line, (seen, start) in zip(lines, marks):
            chance = self.markers[seen].copy()
            for name in traits(line[start:], blank):
                chance += self.traits.get(name, 0.0)
            if best is None:
                best = self.first + chance
            else:
                ways = best[:, None] + self.moves
                came.append(ways.argmax(axis=0).astype(np.int8))
                best = ways.max(axis=0) + chance
            blank = not line.strip()
        states = [int(best.argmax())]
        for back in reversed(came):
            states.append(int(back[states[-1]]))
        found: list[tuple[str, list[str]]] = []
        for state, line, (_, start) in zip(reversed(states), lines, marks):
            if state % 2 == 0 or not found:
                found.append((ROLES[state // 2], [line[start:]]))
            else:
                found[-1][1].append(line)
        whole = [{"role": role, "text": "\n".join(part).strip()} for role, part in found]
        return [turn for turn in whole if turn["text"]]


def learn_speakers(turns: DataFrame) -> SpeakerModel:
    """Learn from all labelled turns (conv_id, turn, role, text).

    Only counts by state and trait reach the driver, a few hundred at most.
    Turns with another role, a null role or a null text teach nothing; with no
    turns at all, every role is as likely and the markers decide.
    """
    known = turns.where(F.col("role").isin(*ROLES))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for role, text in zip(batch["role"], batch["text"]):
                blank = False
                for i, line in enumerate(text.split("\n")):
                    state = 2 * ROLES.index(role) + (i > 0)
                    seen.update((state, name) for name in ("lines", *traits(line, blank)))
                    blank = not line.strip()
            yield pd.DataFrame([(s, n, c) for (s, n), c in seen.items()], columns=["state", "name", "n"])

    lines = known.where("text is not null").select("role", "text").mapInPandas(count, "state int, name string, n long")
    seen = Counter({(r.state, r.name): r.n for r in lines.groupBy("state", "name").agg(F.sum("n").alias("n")).collect()})
    places = known.select("conv_id", "turn", "role").distinct()
    later = places.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("role").alias("next"))
    moves = Counter({(r.role, r.next): r["count"] for r in places.join(later, ["conv_id", "turn"]).groupBy("role", "next").count().collect()})
    starts = Counter({r.role: r["count"] for r in places.where("turn = 0").groupBy("role").count().collect()})
    return SpeakerModel(starts, moves, seen)


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """``transcripts`` (text, ...) with ``turns``, a list of (role, text), and ``chat``, their canonical form.

    All other columns stay, but for earlier ones named turns or chat.  A null,
    empty or blank text has no turns and an empty chat.  Each row is read
    whole and by itself, so repeated rows give equal results.
    """
    names = [c for c in transcripts.columns if c not in ("turns", "chat")]
    kept = transcripts.select(*names)
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = pa.array([model.turns(x.as_py()) for x in batch.column("text")], kind)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), turns], [*names, "turns"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("turns", TURNS)])).withColumn("chat", rendered("turns"))


def rendered(turns: str) -> Column:
    """Turns between start and end marks; marks inside a text are broken up by a space."""

    def turn(t: Column) -> Column:
        return F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), F.replace(t["text"], F.lit("<|im_"), F.lit("<| im_")), F.lit("<|im_end|>\n"))

    return F.concat_ws("", F.transform(turns, turn))
