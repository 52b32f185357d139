"""Row-by-row Python reference implementation of the tournament rules, used to compute expected test results."""

import hashlib
import json
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from matchloom.sources.calls import CALL_NAMES
from tests.comparing import read_source_rows


def find_first_pairing(
    players: list[int], played_pairs: set[frozenset]
) -> list[tuple] | None:
    """Return the first rematch-free pairing found by depth-first search in player order, or None."""
    pairs = []
    unpaired = tuple(players)
    partner_index = 1
    stack = []
    failed_states = set()
    while unpaired:
        if partner_index >= len(unpaired) or unpaired in failed_states:
            if not stack:
                return None
            failed_states.add(unpaired)
            pairs.pop()
            unpaired, partner_index = stack.pop()
        elif frozenset((unpaired[0], unpaired[partner_index])) in played_pairs:
            partner_index += 1
        else:
            pairs.append((unpaired[0], unpaired[partner_index]))
            stack.append((unpaired, partner_index + 1))
            unpaired = unpaired[1:partner_index] + unpaired[partner_index + 1 :]
            partner_index = 1
    return pairs


def count_max_pairs(players: list[int], played_pairs: set[frozenset]) -> int:
    """Return the maximum matching size by adding unconstrained dummy players until everyone can be paired."""
    dummy_players = [object()] * (len(players) % 2)
    while find_first_pairing(players + dummy_players, played_pairs) is None:
        dummy_players += [object(), object()]
    return (len(players) - len(dummy_players)) // 2


@dataclass
class Tournament:
    number: int
    names: dict = field(default_factory=dict)
    had_bye: dict = field(default_factory=dict)
    results: list = field(default_factory=list)

    def register(
        self, player: int, name: str | None, had_bye: bool | None = False
    ) -> None:
        self.names[player], self.had_bye[player] = name, had_bye

    def report(
        self, winner: int | None, loser: int | None, is_draw: bool | None
    ) -> str | None:
        referenced_ids = {winner, loser} - {None}
        if not referenced_ids or not referenced_ids <= self.names.keys():
            return "UNKNOWN_PLAYER"
        if loser is None:
            if self.had_bye[winner]:
                return "ALREADY_HAD_BYE"
            self.had_bye[winner], is_draw = True, False
        self.results.append((winner, loser, is_draw))
        return None

    def wins(self) -> Counter:
        return Counter(winner for winner, _, is_draw in self.results if not is_draw)

    def played(self) -> Counter:
        return Counter(player for result in self.results for player in result[:2])

    def met(self) -> set[frozenset]:
        return {frozenset(result[:2]) for result in self.results}

    def status(self) -> str:
        wins, played = self.wins(), self.played()
        match_counts = {played[player] for player in self.names}
        if match_counts <= {0}:
            return "FIRST_ROUND"
        if len(match_counts) > 1:
            return "INCOMPLETE"
        scores = [wins[player] for player in self.names]
        return "DECIDED" if scores.count(max(scores)) == 1 else "READY"

    def bye_and_pool(self) -> tuple[list[int], list[int]]:
        wins = self.wins()
        ordered_ids = sorted(self.names, key=lambda player: (wins[player], player))
        bye = [player for player in ordered_ids if self.had_bye[player] is False][
            : len(ordered_ids) % 2
        ]
        pool = [player for player in ordered_ids if player not in bye]
        return (
            (bye, pool) if self.status() == "READY" and len(pool) % 2 == 0 else ([], [])
        )

    def bracket_rows(self, widen: bool) -> list[tuple]:
        """Return rows of position, bracket, both player IDs and whether the bracket could be paired."""
        wins, played_pairs, pool = self.wins(), self.met(), self.bye_and_pool()[1]
        positions = {player: index + 1 for index, player in enumerate(pool)}
        rows = []
        while pool:
            bracket_wins = wins[pool[0]]
            size = sum(wins[player] == bracket_wins for player in pool)
            size += size % 2
            while (
                (pairs := find_first_pairing(pool[:size], played_pairs)) is None
                and widen
                and size < len(pool)
            ):
                size += 2
            failure_rows = [(positions[pool[0]], bracket_wins, None, None, False)]
            if pairs is None and widen:
                return failure_rows
            rows += (
                failure_rows
                if pairs is None
                else [(positions[a], bracket_wins, a, b, True) for a, b in pairs]
            )
            pool = pool[size:]
        return rows

    def sheet(self) -> tuple[str, list[tuple]]:
        """Return the pairing outcome and the player pairs in board order."""
        status = self.status()
        if status == "FIRST_ROUND":
            ordered_ids = sorted(
                self.names,
                key=lambda p: hashlib.md5(f"42:{self.number}:{p}".encode()).hexdigest(),
            )
            ordered_ids = ordered_ids[: len(ordered_ids) % 2] + ordered_ids
            return status, list(zip(ordered_ids[::2], ordered_ids[1::2]))
        if status != "READY":
            return status, []
        bye, pool = self.bye_and_pool()
        if not pool:
            return "NO_BYE_CANDIDATE", []
        rows = self.bracket_rows(widen=True)
        if not rows[0][-1]:
            return "NO_VALID_PAIRING", []
        return "PAIRED", [(player, player) for player in bye] + [
            row[2:4] for row in rows
        ]

    def named_boards(self) -> list[tuple]:
        return [
            (board, a, self.names[a], b, "Give a Bye" if a == b else self.names[b])
            for board, (a, b) in enumerate(self.sheet()[1], 1)
        ]

    def seats(self) -> list[tuple]:
        wins = self.wins()
        played = self.played()
        status = self.status()
        assignments = {}
        for board, (a, b) in enumerate(self.sheet()[1], 1):
            assignments[a], assignments[b] = (board, b), (board, a)
        return [
            (
                self.number,
                p,
                wins[p],
                played[p],
                status,
                *assignments.get(p, (None, None)),
            )
            for p in self.names
        ]


def load_tournaments(source: str) -> dict[int, Tournament]:
    tournaments = {}
    for tournament_id, player, name, had_bye, _ in read_source_rows(source, "players"):
        tournaments.setdefault(tournament_id, Tournament(tournament_id)).register(
            player, name, had_bye
        )
    for tournament_id, _, winner, loser, is_draw, _ in read_source_rows(
        source, "match_records"
    ):
        if tournament_id in tournaments:
            tournaments[tournament_id].results.append((winner, loser, is_draw))
    return tournaments


def feed(source: str, table: str) -> list[tuple]:
    """Return the deduplicated rows of a feed table in call order."""
    return sorted(set(read_source_rows(source, table)), key=lambda row: row[:2])


def parse_call(body: str | None) -> tuple:
    """Status, call, name, winner, loser and draw."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def has_valid_type(value, expected_type: type) -> bool:
        return (
            value is None
            or type(value) is expected_type
            and (expected_type is not int or -(2**63) <= value < 2**63)
        )

    try:
        fields = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        fields = None
    if not isinstance(fields, dict):
        return ("MALFORMED", *[None] * 5)
    if fields.get("call") not in CALL_NAMES:
        return ("UNKNOWN_CALL", *[None] * 5)
    field_types = {
        "register": {"name": str},
        "report": {"winner": int, "loser": int, "draw": bool},
    }.get(fields["call"], {})
    if not all(
        has_valid_type(fields.get(name), expected_type)
        for name, expected_type in field_types.items()
    ):
        return ("BAD_FIELD", *[None] * 5)
    values = [
        fields.get(name) if name in field_types else None
        for name in ("name", "winner", "loser", "draw")
    ]
    return ("OK", fields["call"], *values)


def replay_calls(source: str) -> tuple[dict[int, Tournament], list[tuple], list[tuple]]:
    """Replay the call log and return the final tournament states, rejected calls and response rows."""
    tournaments = {}
    registration_counts = defaultdict(int)
    rejected_calls = []
    responses = []
    first_query_seqs = defaultdict(dict)
    for tournament_id, seq, body, _ in feed(source, "call_log"):
        state = tournaments.setdefault(tournament_id, Tournament(tournament_id))
        status, call, name, winner, loser, is_draw = parse_call(body)
        reason = None if status == "OK" else status
        if call == "register":
            registration_counts[tournament_id] += 1
            state.register(registration_counts[tournament_id], name)
        elif call == "report":
            reason = state.report(winner, loser, is_draw)
        elif call == "delete_matches":
            state.results.clear()
        elif call == "delete_players" and state.results:
            reason = "MATCHES_EXIST"
        elif call == "delete_players":
            state.names.clear()
        elif call:
            response_seq, (header, *lines) = first_query_seqs[tournament_id].setdefault(
                call, seq
            ), _build_response(state, call)
            responses.append((tournament_id, seq, call, 0, response_seq, *header[1:]))
            responses += [
                (tournament_id, seq, call, line[0], None, *line[1:])
                for line in lines
                if response_seq == seq
            ]
        if reason:
            rejected_calls.append((tournament_id, seq, body, reason))
        elif call not in ("count", "standings", "pairings"):
            first_query_seqs[tournament_id].clear()
    return tournaments, rejected_calls, responses


def _build_response(state: Tournament, call: str) -> list[tuple]:
    lines = [
        (
            0,
            len(state.names),
            state.sheet()[0] if call == "pairings" else None,
            *[None] * 6,
        )
    ]
    if call == "standings":
        wins, played = state.wins(), state.played()
        for rank, p in enumerate(sorted(state.names, key=lambda p: (-wins[p], p)), 1):
            lines.append(
                (rank, None, None, p, state.names[p], wins[p], played[p], None, None)
            )
    if call == "pairings":
        for board, a, name_a, b, name_b in state.named_boards():
            lines.append((board, None, None, a, name_a, None, None, b, name_b))
    return lines
