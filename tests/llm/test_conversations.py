"""Test conversation repair against a brute-force edit script search. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import generate_text, table
from tests.support import assert_rows, executed_plan
from tritally.llm import conversations, edit_paths, jobs
from tritally.llm.conversations import MIN_TURN_BYTES, ConversationRepair
from tritally.llm.tables import read_table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"u": "user", "a": "assistant"}
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, 0, "system", "Alone."),
    (3, None, "user", "First?"),
    (3, 7, "assistant", "Cut of"),
    (3, 7, "agent", "Done. \t\n\x0b\x0c\r"),
    *[(4, 1, "user", "Twice.")] * 2,
    (4, 2, "", "No role."),
    (4, 3, "ünknown", " "),
    (5, -(2**63), "user", ""),
    (5, 2**63 - 1, "user", " "),
    (6, 0, "User", generate_text(200_000, 1) + "!"),
    (6, 1, "assistant", generate_text(200_000, 1) + "!" + " " * 100_000),
    (None, 0, "user", "Whose?"),
    (None, 1, "user", "Nobody's."),
]


def detect_faults(turns) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        checks = {"blank": not stripped, "duplicate": (role, text) in seen}
        checks["truncated"] = not stripped.endswith(tuple(".!?"))
        faults.append(
            next((name for name, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def candidate_edits(turn, fault) -> list[tuple]:
    """Return every candidate ``(cost, edit code, output turns)`` for one turn."""
    turn_number, role, text = turn
    if fault in ("blank", "duplicate"):
        return [(2, "D", ())]
    penalty = 5 * (fault == "truncated")
    role_changes = [
        (1 + penalty, "R", (("R", turn_number, new_role, text),))
        for new_role in ROLES.values()
    ]
    return [
        (2, "D", ()),
        (penalty, "K", (("K", turn_number, role, text),)),
        *role_changes,
    ]


INSERT_OPTIONS = [
    (5 * len(roles), "I" * len(roles), tuple(("I", None, ROLES[r], "") for r in roles))
    for roles in ("", "u", "a", "ua", "au")
]


def build_edit_choices(turns) -> list[list[tuple]]:
    choices = [INSERT_OPTIONS]
    for turn, fault in zip(turns, detect_faults(turns)):
        choices += [candidate_edits(turn, fault), INSERT_OPTIONS]
    return choices


def role_initials(output_turns) -> str:
    return "".join(role[:1] or "?" for _, _, role, _ in output_turns)


def joined(parts) -> tuple:
    costs, edit_codes, output_turns = zip(*parts)
    return sum(costs), "".join(edit_codes), sum(output_turns, ())


def best_script_exhaustive(turns) -> tuple:
    scripts = map(joined, product(*build_edit_choices(turns)))
    return min(
        script
        for script in scripts
        if VALID_ROLE_SEQUENCE.fullmatch(role_initials(script[2]))
    )


def best_script_dp(turns) -> tuple:
    """Find the cheapest edit script by backward DP, keeping the best script per role prefix."""
    best = {"": (0, "", ())}
    for choices in reversed(build_edit_choices(turns)):
        candidates = defaultdict(list)
        for (prefix, script), choice in product(best.items(), choices):
            prefix = role_initials(choice[2]) + prefix
            if re.fullmatch("s(ua)+|a?(ua)*", prefix):
                candidates[re.sub("(ua)+", "ua", prefix)].append(
                    joined([choice, script])
                )
        best = {
            prefix: min(scripts, key=lambda s: s[:2])
            for prefix, scripts in candidates.items()
        }
    return min(
        script
        for prefix, script in best.items()
        if VALID_ROLE_SEQUENCE.fullmatch(prefix)
    )


def brute_force(rows, expected=()) -> tuple[list, list]:
    """Return the expected report rows and repaired turns."""
    turns_by_id = defaultdict(list, {conv_id: [] for conv_id in expected})
    report = []
    repaired = []
    for conv_id, turn, *fields in rows:
        turns_by_id[conv_id].append(
            (turn, *(" " if value is None else value for value in fields))
        )
    for conv_id, turns in turns_by_id.items():
        turns.sort(
            key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode())
        )
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            detect_faults(turns).count(name)
            for name in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, edit_codes, output_turns = best_script_dp(turns)
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for *_, role, text in output_turns).encode()
        )
        gaps = gaps if gaps < 2**63 else None
        report.append(
            (
                conv_id,
                gaps,
                *fault_counts,
                invalid_transitions,
                cost,
                edit_codes,
                digest.hexdigest(),
            )
        )
        repaired += [
            (conv_id, position, *turn) for position, turn in enumerate(output_turns)
        ]
    return report, repaired


def generate_random_turns(conv_id: int, size: int) -> list[tuple]:
    rng = random.Random(conv_id)
    roles = rng.choices(["user", "assistant", "system", "tool"], [4, 4, 2, 1], k=size)
    templates = rng.choices(["Turn {}.", "Turn {}?", "Cut {}", "Again.", ""], k=size)
    texts = map(str.format, templates, range(size))
    return [(conv_id, rng.randrange(2 * size), *turn) for turn in zip(roles, texts)]


def assert_repair_matches(repair: ConversationRepair, rows, expected=()) -> None:
    report, repaired = brute_force(rows, expected)
    assert_rows(repair.report(), report)
    assert_rows(repair.turns(), repaired)


def test_reference_dp_matches_exhaustive_search():
    for seed in range(24):
        turns = [row[1:] for row in generate_random_turns(seed, 1 + seed % 3)]
        assert best_script_dp(turns) == best_script_exhaustive(turns)


def test_repairs_all_short_and_random_longer_conversations(spark):
    roles = ["system", "user", "assistant", "tool"]
    turn_types = [*product(roles, ["Fine {}.", "Cut {}"]), ("user", "")]
    sequences = [
        sequence
        for size in range(1, 4)
        for sequence in product(turn_types, repeat=size)
    ]
    rows = [
        (-1 - index, turn, role, text.format(turn))
        for index, sequence in enumerate(sequences)
        for turn, (role, text) in enumerate(sequence)
    ]
    rows += [
        row
        for conv_id in range(400)
        for row in generate_random_turns(conv_id, 4 + conv_id % 30)
    ]
    repair = ConversationRepair(table(spark, rows, TURN_SCHEMA))
    assert_repair_matches(repair, rows)
    assert executed_plan(repair.report()).count("- Exchange ") == 1


@pytest.mark.parametrize("segment_bytes", [conversations.SEGMENT_BYTES, 1])
def test_edge_cases(spark, segment_bytes):
    expected_ids = table(spark, [(3,), (99,), (99,)], "conv_id bigint")
    turns = table(spark, EDGE_CASE_ROWS, TURN_SCHEMA)
    assert_repair_matches(
        ConversationRepair(turns, expected=expected_ids, segment_bytes=segment_bytes),
        EDGE_CASE_ROWS,
        [99],
    )


def test_splits_long_conversations_into_bounded_segments(spark, cluster_plans):
    rows = [
        row
        for conv_id in range(120)
        for row in generate_random_turns(conv_id, 1 + conv_id % 15)
    ]
    rows += generate_random_turns(500, 600) + [(501, None, "user", "The same.")] * 100
    repair = ConversationRepair(
        table(spark, rows, TURN_SCHEMA), segment_bytes=3 * MIN_TURN_BYTES
    )
    assert_repair_matches(repair, rows)
    assert [
        part.selectExpr("max(size(turns))").first()[0] for part in repair._parts
    ] == [3, 3]


def test_pointer_doubling_ranks_edit_scripts_lexicographically():
    scripts = ["KKKKKD", "KKKKK", "", "KKKKKD", "KKKKKI", "DR"]
    edits = np.array(
        [edit_paths.EDIT_LETTERS.index(c) for script in scripts for c in [*script, ""]]
    )
    starts = np.cumsum([0] + [len(script) + 1 for script in scripts[:-1]])
    pointers = np.arange(len(edits)) + (edits != edit_paths.STOP)
    ranks, stops, nodes, bounds = edit_paths.rank_paths(edits, pointers, starts)
    assert [sorted(ranks).index(r) for r in ranks] == [
        sorted(scripts).index(s) for s in scripts
    ]
    assert (
        list(stops - starts)
        == list(np.diff(bounds))
        == [len(script) for script in scripts]
    )
    assert list(nodes) == list(np.flatnonzero(edits))


def test_empty_input(spark):
    assert_repair_matches(ConversationRepair(table(spark, [], TURN_SCHEMA)), [])


def test_job_matches_brute_force(spark, medium_dir):
    turns = read_table(spark, medium_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    assert_rows(
        jobs.conversation_repair(spark, medium_dir), brute_force(turns.collect())[1]
    )
