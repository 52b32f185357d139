"""Hand-calculated expected results for jobs otherwise tested only against SQL. All names are fictional."""

import pytest

from matchloom.plans import audits, menus, pairing, standings
from tests.awkward import write_source
from tests.comparing import assert_rows_equal


def make_tournament(
    tournament_id: int, n_players: int, *results: tuple
) -> dict[str, list]:
    return {
        "players": [
            (tournament_id, player_id, None, False)
            for player_id in range(1, n_players + 1)
        ],
        "match_records": [
            (tournament_id, match_id, *result)
            for match_id, result in enumerate(results, 1)
        ],
    }


def make_request(
    seq: int, verb: str, item_id=None, restaurant_id=None, name=None, price=None
) -> tuple:
    return (seq, verb, item_id, restaurant_id, None, name, None, None, price)


# Five players after two rounds, with 1, 1, 2, 0 and 2 wins respectively.
TOURNAMENT_TABLES = make_tournament(1, 5, (1, 2), (3, 4), (5,), (3, 1), (5, 4), (2,))

MENU_TABLES = {
    "restaurants": [(1, "Corner"), (2, "Dock")],
    "menu_items": [
        (1, "Soup", None, None, "$3", 2),
        (2, "Soup", None, None, "$4", 1),
        (3, "Tea", None, None, "$1", 1),
    ],
    "menu_requests": [
        *(
            make_request(1, "find", name="Soup"),
            make_request(2, "find", None, 1, "Soup"),
            make_request(3, "find", name="tea"),
        ),
        *(
            make_request(5, "set_price", 1, price="$5"),
            make_request(4, "set_price", 1, price="$6"),
            make_request(6, "set_price", 3),
        ),
        *(
            make_request(7, "delete", name="Soup"),
            make_request(8, "delete", None, 2, "Soup"),
            make_request(9, "DELETE", name="Tea"),
        ),
    ],
}

EXAMPLES = {
    "opponents' wins break ties": (
        standings.tiebreak_standings,
        TOURNAMENT_TABLES,
        [
            *((1, 3, 2, 1, 1, 0, 1), (1, 5, 2, 0, 0, 0, 2)),
            *((1, 1, 1, 3, 1, 1, 3), (1, 2, 1, 1, 0, 0, 4), (1, 4, 0, 4, 0, 0, 5)),
        ],
    ),
    "a round ranks only those who have played it": (
        standings.standings_by_round,
        make_tournament(1, 3, (1, 2), (3,), (2, 3)),
        [
            (1, 1, 1, 1, 1, 1),
            (1, 3, 1, 2, 1, 1),
            (1, 2, 1, 1, 0, 3),
            (1, 2, 2, 3, 1, 1),
            (1, 3, 2, 3, 1, 1),
        ],
    ),
    "a gap and an upset": (
        pairing.pairing_quality,
        make_tournament(1, 3, (1, 2), (1,), (3, 1), (2, 3, True)),
        [(1, 3, 1, 2, 1.0, 1)],
    ),
    "byes use up no opponent": (
        pairing.open_opponents,
        TOURNAMENT_TABLES,
        [
            (1, 1, 1, 2, 2, 0),
            (1, 2, 1, 1, 3, 0),
            (1, 3, 2, 2, 2, 1),
            (1, 4, 0, 2, 2, 0),
            (1, 5, 2, 1, 3, 1),
        ],
    ),
    "a sheet with a rematch, a stranger and a double seat": (
        audits.validate_pairing_sheets,
        TOURNAMENT_TABLES
        | {"proposed_pairs": [(1, 1, 2, 1), (1, 1, 2, 1), (1, 2, 1, 9), (1, 3, 4, 4)]},
        [(1, 3, 1, 1, 1, 0, 2, 1, False)],
    ),
    "weaker players have yet to play the round of the bye": (
        audits.audit_byes,
        make_tournament(1, 5, (1, 2), (3, 4), (5,), (1,)),
        [(1, 3, 5, 1, 0, 0, "FAIR"), (1, 4, 1, 2, 1, 0, "NOT_WEAKEST")],
    ),
    "byes recorded first, given twice and given to a stranger": (
        audits.audit_byes,
        make_tournament(1, 3, (3,), (1, 2), (2,), (3,), (9,)),
        [
            *((1, 1, 3, 1, 0, 0, "FAIR"), (1, 3, 2, 2, 0, 0, "FAIR")),
            *((1, 4, 3, 2, 1, 0, "SECOND_BYE"), (1, 5, 9, 1, 0, 0, "UNKNOWN_PLAYER")),
        ],
    ),
    "many, one and no dish of a name": (
        menus.find_rows,
        MENU_TABLES,
        [
            (1, "MANY", 2, 1, "$3", "Dock"),
            (2, "ONE", 1, 2, "$4", "Corner"),
            (3, "NONE", 0, None, None, None),
        ],
    ),
    "the last price wins, even none": (
        menus.update_rows,
        MENU_TABLES,
        [
            (1, "Soup", None, None, "$5", 2, 5),
            (2, "Soup", None, None, "$4", 1, None),
            (3, "Tea", None, None, None, 1, 6),
        ],
    ),
    "only an unambiguous name deletes": (
        menus.delete_rows,
        MENU_TABLES,
        MENU_TABLES["menu_items"][1:],
    ),
}


@pytest.mark.parametrize("example", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, example):
    job, tables, expected = EXAMPLES[example]
    assert_rows_equal(job(spark, write_source(tmp_path, **tables)), expected)
