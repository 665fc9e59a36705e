"""Conversation repair against a search over all short edit sequences, on made-up turns."""

import hashlib
import itertools
import random
import re

from tidewater.llm import conversations

FORM = re.compile(r"(s?(ua)+)?")


def all_edits(turns):
    """The least (cost, letters) by trying every edit of every turn with up to two inserts between."""
    best = None
    inserts = [()] + [c for n in (1, 2) for c in itertools.product("ua", repeat=n)]
    options = []
    for role, fault in turns:
        stay = [] if fault in ("blank", "duplicate") else [("K", 0, role), ("R", 3, "u"), ("R", 3, "a")]
        options.append([("D", 4, "")] + [(e, c + 3 * (fault == "truncated"), r) for e, c, r in stay])
    for edits in itertools.product(*options):
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            roles = "".join(gaps[0]) + "".join(e[2] + "".join(g) for e, g in zip(edits, gaps[1:], strict=True))
            if FORM.fullmatch(roles):
                letters = "I" * len(gaps[0]) + "".join(e[0] + "I" * len(g) for e, g in zip(edits, gaps[1:], strict=True))
                found = 3 * sum(map(len, gaps)) + sum(e[1] for e in edits), letters
                best = min(best or found, found)
    return best


def test_edits_equal_a_full_search():
    rng = random.Random(2)
    faults = ["", "", "", "truncated", "blank", "duplicate"]
    for n in (0, 1, 2, 3):
        for _ in range(40 if n else 1):
            turns = [(rng.choice("suauax "), rng.choice(faults)) for _ in range(n)]
            assert conversations.cheapest_edits(turns) == all_edits(turns), turns


def sha(lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_of_whole_conversations(spark):
    # turns made up for this test
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
            (2, None, "user", "First?"), (2, 1, "user", "First?"), (2, 5, "assistant", "cut of"), (2, 6, "user", " \t"),
            (3, 1, None, None), (4, 3, "user", "Alone?"), (None, 0, "assistant", "No id."), (None, 7, "assistant", "No id?")]
    rows += [(5, i, "au"[i % 2] + "x", f"t{i}.") for i in range(3000)]
    data = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, place string").repartition(3)
    got = {r.conv_id: tuple(r[1:]) for r in conversations.repaired(data).collect()}
    assert got.pop(5)[:7] == (0, 0, 0, 0, 0, 6, "I" + "K" * 3000 + "I")
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha(["system:Be brief.", "user:Hi!", "assistant:Hello. \n"])),
        2: (3, 1, 1, 1, 1, 11, "KDKD", sha(["user:First?", "assistant:cut of"])),
        3: (0, 1, 0, 0, 0, 4, "D", sha([])),
        4: (0, 0, 0, 0, 0, 3, "KI", sha(["user:Alone?", "assistant:"])),
        None: (6, 0, 0, 0, 1, 3, "RK", sha(["user:No id.", "assistant:No id?"])),
    }
    assert conversations.repaired(data.limit(0)).count() == 0
