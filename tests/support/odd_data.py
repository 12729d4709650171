"""A small archive, live feed and landing zone full of edge cases and malformed records.

All data is synthetic, and the invalid JSON is intentional. There are few players, so that they
meet the reports' minimum thresholds, and few distinct values, so that ties and rounding midpoints
are common. The data is skewed: one team plays most matches, and one match has a third of the feed.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support.rows import (
    make_feed_event,
    event,
    make_raw_file,
    make_lineup_entry,
    record,
)

TEAMS = [1, 2, 3, 4, 5, 6, 7, 8, 2**40]
MATCHES = [2**33 + 7 * i for i in range(150)]
POSITIONS = ["Goalkeeper", "Left Back", "Left Midfield", "Center Forward"]
NAMES = [
    "Ada Zorvane",
    "zorvane",
    "Émile  d'Ørsted ",
    "Kai\xa0Longsurnamed",
    "𝔘𝔫𝔦𝔠𝔬𝔡𝔢𝔫𝔞𝔪𝔢",
    "Ａ Wide",
    " ",
    None,
]
XG_VALUES = [
    0.05,
    0.125,
    0.25,
    0.5,
    0.005,
    0,
    1,
    "0.25",
    "2.5e-1",
    1.5,
    -0.25,
    "n/a",
    "",
    "NaN",
    None,
    [0.5],
    True,
]
OUTCOMES = ["Goal", "Goal", "Goal", "Saved", "Off T", "goal", "Goal ", None]
TYPES = ["Shot"] * 12 + [
    "Pass",
    "Pass",
    "Pressure",
    "Dribble",
    "Foul Committed",
    "Duel",
    "Block",
    "shot",
]
LOAD_TIMES = [
    datetime(2021, 5, 1),
    datetime(2024, 6, 30, 23, 59, 59, 999999),
    datetime(2024, 7, 1),
]


class EdgeCaseDataGenerator:
    """Generates deterministic rows for all tables from a fixed seed."""

    def __init__(self):
        self.random = random.Random(7)
        self.pick = self.random.choice
        self.teams = {match_id: self._pairing() for match_id in MATCHES}

    def tables(self) -> dict[str, list[dict]]:
        feed = self._feed()
        return {
            "match_records": [
                version
                for match_id in MATCHES[3:]
                for version in self._versions(match_id)
            ],
            "match_lineups": [
                row for match_id in MATCHES[1:] for row in self._team_sheets(match_id)
            ],
            "match_events": self._archive(),
            "league_teams": [
                {
                    "team_id": team_id,
                    "team_name": f"Team {team_id}",
                    "league": league,
                    "league_order": 9 - team_id,
                }
                for league, team_ids in {
                    "North": [1, 2, 3, 4],
                    "Süd": [5, 6, 7],
                    "Idle": [9],
                }.items()
                for team_id in team_ids
            ],
            "match_files": self._files(
                "matches/4", [list(map(self._raw_match, MATCHES[:8]))]
            ),
            "event_files": self._files(
                "events", [[self._raw_event() for _ in range(30)] for _ in range(6)]
            ),
            "lineup_files": self._files(
                "lineups", [list(map(self._raw_sheet, (1, 2))) for _ in range(6)]
            ),
            "feed_files": [
                make_raw_file(
                    f"live/batch_{i}.json", "\n".join(map(self._line, feed[i::30])), i
                )
                for i in range(9)
            ],
            "live_feed": feed
            + [
                make_feed_event(row, self.random.randrange(100))
                for row in self._passes(MATCHES[4:5])
            ],
        }

    def _mostly(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.12 else default

    def _pairing(self) -> tuple[int, int]:
        """Return a random pair of team IDs, which are occasionally equal."""
        return tuple(
            self.random.sample(
                [self.pick([1, self.pick(TEAMS)]), self.pick(TEAMS[1:])], 2
            )
        )

    def _versions(self, match_id: int) -> list[dict]:
        competition = {
            "competition_name": self.pick(["Cup", "Liga", None]),
            "country_name": self.pick(["X", None]),
        }
        versions = [
            record(
                match_id,
                self._mostly(self.teams[match_id], self._pairing()),
                self._mostly(
                    (self.pick([0, 1, 2]), self.pick([0, 1])),
                    (None, None),
                    (3, None),
                    (9, 0),
                ),
                match_date=str(
                    date(2022, 1, 1) + timedelta(days=self.random.randrange(25))
                ),
                competition_id=self.pick([1, 2]),
                competition=self._mostly(competition, None),
                home_team_name=self.pick(["Ölhaven", "Olhaven "]),
                last_updated=updated_at,
            )
            for updated_at in self.random.sample(
                ["2022-02-01T10:00", "2024-07-01", "2025-01-01T00:00"],
                self.pick([1, 2]),
            )
        ]
        return versions + versions[: self.pick([0, 1])]

    def _team_sheets(self, match_id: int) -> list[dict]:
        home_id, away_id = self.teams[match_id]
        rows = [
            make_lineup_entry(
                match_id,
                self._mostly(team_id, team_id, team_id, home_id),
                10 * team_id + player_index,
                position,
                team_name=self._mostly(f"Team {team_id}", f"Équipe {team_id}"),
                country_id=self.pick([1, 2, None]),
                country_name=self.pick(["X", "Y", None]),
                cards_json=self.pick(
                    ["[]", "[ ]", '[{"card_type": "Yellow Card"}]', None]
                ),
                **self._mostly(
                    {},
                    {"positions_json": None},
                    {"positions_json": "[]"},
                    {"positions_json": "[{"},
                ),
            )
            for team_id in self._mostly(
                [home_id, away_id], [home_id], [home_id, away_id, 8]
            )
            for player_index, position in enumerate(POSITIONS)
            if self.random.random() < 0.95
        ]
        return rows + rows[:2]

    def _point(self) -> list[float | None]:
        """Return a point on a coarse grid, so that it often falls on a cell or pitch boundary."""
        x = self._mostly(
            2.0 * self.random.randint(0, 60), None, math.nan, -0.1, 120.1, 120.0
        )
        return [
            x,
            self._mostly(2.5 * self.random.randint(0, 32), None, math.nan, 80.0, 81.0),
        ]

    def _payload(self, team_id: int, end: list) -> str:
        outcome = self._mostly({"name": self.pick(OUTCOMES)}, "Goal", ["Goal"], None)
        payload = {
            "possession_team": self._mostly(
                {"name": f"Team {self.pick([team_id, 1])}"}, None, 5
            ),
            "shot": self._mostly(
                {"outcome": outcome, "xg": self.pick(XG_VALUES)}, None, "", [], {}
            ),
            "pass": {
                "goal_assist": self.pick([True, False, None, "true", 1]),
                "outcome": self._mostly(None, {"name": "Out"}, {}),
                "recipient": self._mostly(
                    {"id": 10 * team_id + self.random.randrange(4)}, {"id": "x"}, 7
                ),
                "end_location": self._mostly(
                    end, end[:1], [], None, "far", [None, 3], list(map(str, end))
                ),
            },
            "foul_committed": {
                "card": {"name": self.pick(["Red Card", "Second Yellow"])}
            },
            **self._mostly(
                {},
                {"shot.xg": 1},
                {"größe": {"é": 1}},
                {"note": '{"a": 1}'},
                {"old": {"shot": {"xg": 1}}},
            ),
        }
        text = json.dumps(payload)
        return self._mostly(
            text,
            text[:-1],
            text[:60],
            f"{text}}}",
            f"{text} {text}",
            f"[{text}]",
            "null",
            "",
        )

    def _event(
        self,
        match_id: int,
        event_type: str | None,
        team_id: int,
        player_index: int,
        start: list,
        end: list,
    ) -> dict:
        return event(
            event_type,
            match_id=match_id,
            event_index=self.random.randrange(500),
            match_period=self._mostly(self.pick([1, 2]), 3, 5),
            match_minute=self._mostly(5 * self.random.randrange(20), None, -1, 96, 120),
            period_clock=self._mostly(
                f"00:{self.random.randrange(45):02}:00.000", None
            ),
            team_id=team_id,
            team_name=f"Team {team_id}",
            player_id=self._mostly(
                10 * team_id + player_index, 10 * team_id + player_index, None
            ),
            player_name=self._mostly(
                NAMES[(team_id + player_index) % len(NAMES)], None
            ),
            location_x=start[0],
            location_y=start[1],
            raw_json=self._payload(team_id, end),
            ingestion_ts={7: LOAD_TIMES[1], 8: LOAD_TIMES[2]}.get(
                team_id, self.pick(LOAD_TIMES)
            ),
        )

    def _any_event(self, match_id: int) -> dict:
        team_id = self._mostly(self.pick(self.teams[match_id]), 1)
        end = [self.pick([0, 60, 110, 120, 125]), self.pick([0, 40, 80])]
        return self._event(
            match_id,
            self.pick(TYPES),
            team_id,
            self.pick([0, 1, 2, 2, 3, 3, 3]),
            self._point(),
            end,
        )

    def _passes(self, match_ids: list[int]) -> list[dict]:
        # Locations are chosen so that some passes end exactly 15 units from one teammate, or equidistant from two.
        start_locations = [[30.0, 30.0], [40.0, 30.0], [50.0, 30.0], [40.0, 50.0]]
        end_locations = [[35, 30], [45, 30], [65, 30], [40, 40], [40, 64.9], [110, 5]]
        return [
            self._event(
                match_id,
                "Pass",
                team_id,
                player_index,
                self._mostly(start, [start[0], None]),
                self.pick(end_locations),
            )
            for match_id in match_ids
            for team_id in self.teams[match_id]
            for player_index, start in enumerate(start_locations)
            for _ in range(self.pick([12, 30, 40]))
        ]

    def _archive(self) -> list[dict]:
        return self._passes(MATCHES[:4]) + [
            self._any_event(match_id) for match_id in MATCHES[:-3] for _ in range(50)
        ]

    def _feed(self) -> list[dict]:
        feed_events = []
        for _ in range(300):
            original = self._any_event(self.pick([*MATCHES[2:10], *MATCHES[4:5] * 3]))
            event_time = self.random.randrange(400) / 4
            ingestion_time = event_time + self.pick(
                [0.01, 0.01, 0.5, 3, 10, 10.001, 45, -30]
            )
            null_overrides = self._mostly(
                {}, {"team_id": None}, {"event_type_name": None}, {"raw_json": None}
            )
            feed_events += [
                make_feed_event(
                    {**original, **null_overrides}, event_time, ingestion_time
                )
            ] * self._mostly(1, 2, 20)
            for delay in self.random.sample(
                [0.1, 5, 40, 3000], self.pick([0, 0, 1, 2])
            ):
                corrected = self._any_event(
                    self._mostly(original["match_id"], *MATCHES[2:12])
                )
                redelivered = {
                    **self.pick([original, corrected]),
                    "event_id": original["event_id"],
                }
                feed_events.append(
                    make_feed_event(
                        redelivered,
                        self._mostly(event_time, event_time - 2),
                        ingestion_time + delay,
                    )
                )
        return self.random.sample(feed_events, len(feed_events))

    def _loose(self, number):
        return self._mostly(
            number, str(number), "45+2", "n/a", "", None, 1.5, 2**70, [1]
        )

    def _raw_match(self, match_id: int) -> dict:
        return {
            "match_id": self._loose(match_id),
            "match_date": "2025-05-01",
            "competition_id": 99,
            "competition": self._mostly(
                {"competition_id": "n/a", "competition_name": 'The "Cup" '}, None, "Cup"
            ),
            "home_team": {
                "home_team_id": self._loose(1),
                "home_team_name": "Ölhaven",
                "country": None,
            },
            "away_team": self._mostly(
                {"away_team_id": "2", "away_team_name": "Team\t2"}, None
            ),
            "home_score": self._loose(2),
            "away_score": 0,
            "match_week": self.pick([3, "play-off"]),
            "stadium": {"id": [], "name": "Park"},
            "last_updated": "2025-05-02T00:00",
            "unknown": {"deep": [1, None]},
        }

    def _raw_event(self) -> dict:
        return {
            "id": f"raw-{self.random.randrange(100)}",
            "index": self.pick([7, 2**31]),
            "period": 1,
            "minute": self._loose(40),
            "type": self._mostly(
                {"id": self._loose(2**40), "name": "Shot"}, None, "Shot"
            ),
            "team": {"id": 1, "name": "Ölhaven"},
            "player": self._mostly(
                {"id": self._loose(11), "name": self.pick(NAMES)}, None
            ),
            "location": self._mostly(
                [100.0, 0.00001], [], [1], ["3.5", "far"], None, 4
            ),
            "shot": {"xg": 0.1234567890123},
            **self._mostly({}, {"match_id": 5}, {"new": [{"a": "b\n"}]}),
        }

    def _raw_sheet(self, team_id: int) -> dict:
        players = [
            {
                "player_id": self._loose(10 * team_id + player_index),
                "player_name": self.pick(NAMES),
                "jersey_number": self._loose(player_index),
                "country": self._mostly({"id": self._loose(3), "name": "X"}, None),
                "cards": self.pick(
                    [[], None, [{"card_type": "Red Card", "period": 2}]]
                ),
                "positions": self._mostly(
                    [{"position": position, "from": "00:00"}], []
                ),
            }
            for player_index, position in enumerate(POSITIONS)
        ]
        lineup = self._mostly(players + players[:1], None, [])
        return {
            "team_id": self._loose(team_id),
            "team_name": f"Team {team_id}",
            "lineup": lineup,
        }

    def _files(self, directory: str, bodies: list[list[dict]]) -> list[dict]:
        text = json.dumps(bodies[0])
        malformed_bodies = [
            "",
            "[]",
            "null",
            text[:-1],
            f"{text}]",
            text + text,
            json.dumps(bodies[0][0]),
            f"[{text}]",
        ]
        for non_object in ("3", "null", '""', '"{}"', "[]"):
            malformed_bodies += [
                f"[{non_object}, {text[1:]}",
                f"{text[:-1]}, {non_object}]",
            ]
        unexpected_paths = ["1.json.tmp", "x1.json", "1/2/3.json"]
        return [
            *(
                make_raw_file(f"{directory}/{match_id}.json", body)
                for match_id, body in zip(MATCHES, bodies)
            ),
            *(
                make_raw_file(f"{directory}/{i}.json", body)
                for i, body in enumerate(malformed_bodies)
            ),
            *(make_raw_file(f"{directory}/{path}", text) for path in unexpected_paths),
            make_raw_file("stray.json", text),
        ]

    def _line(self, feed_event: dict) -> str:
        fields = {
            name: value
            for name, value in feed_event.items()
            if isinstance(value, str | int | None)
        }
        mixed_type_fields = {
            "match_minute": self._loose(12),
            "location_x": self._loose(33.5),
            "event_index": self._loose(2**31),
        }
        text = json.dumps(
            {
                **fields,
                **mixed_type_fields,
                **self._mostly({}, {"var": {"on": True}}, {"vár": False}),
            }
        )
        return self._mostly(
            text,
            text[:-9],
            f"{text}\r",
            f"{text},",
            " \t\r",
            "",
            "feed restarted",
            "[1]",
            "null",
        )
