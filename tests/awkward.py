"""A small dataset with a high density of edge cases.

All data is synthetic, and the malformed documents and lines are intentional. Timestamps fall on or
near window and range boundaries, and most keys are duplicated.
"""

import base64
import json
import random
from urllib.parse import quote

from tests.builders import (
    at,
    encode_base64,
    entity_lists,
    line_time,
    millis,
    push_body,
    tweet,
)

ENTITIES = [
    *["#Hot"] * 6,
    *[
        "#HOT",
        "#stop",
        "#a",
        "#b",
        "#c",
        "@a",
        "@a_b",
        "@Ann",
        "@bob",
        "@cy",
        "#d",
        "#e",
        "#f",
    ],
    *[
        "#Été",
        "#ЖУК",
        "#ｚ",
        "#😀",
        "#",
        "# pad",
        "#it's",
        '#q"uote',
        "#back\\slash",
        "#a,1",
        "#[x]",
    ],
]
AUTHORS = ["Ann", "ANN", "bob", "Cy", "dee", "Émile", "", None]
TEXTS = [
    *[
        "red fox #a http://x.example/y red",
        "Red hen\n\n \t\r\nblue@fox sky",
        "blue sky it's '",
    ],
    *["fox hen\n \n", "", "naïve hen 7up😀", "sky\x0bhttpfox\x0bhen #tag\nred"],
]
BOUNDARY_TIMES = [
    -3600,
    0,
    10,
    600,
    1200,
    1800,
    2100,
    2700,
    3600,
    5400,
    18000,
    28620,
    28770,
    28800,
    29400,
]
OFFSETS = [0, 0, 0, 0.001, -0.001, 1, 5, 10, 20, 30, 59.999, 60, -10, 300]
DELAYS = [0, 0, 0.000001, 1, 59.9995, 60, 60.0005, 60.001, 70, 650, 4000, -5]
BIG_ID = 2**62

BROKEN_DOCUMENTS = [
    *[None, "", " ", "null", "42", "[]", "{}", '"text"', f"[{tweet(0, '#a')}]"],
    *[
        tweet(0, "#a")[:-1],
        tweet(0, "#a")[:60],
        tweet(0, "#a") + " x",
        tweet(0, "#a") * 2,
    ],
    *[
        tweet(0, "#a").replace('"', "'"),
        json.dumps({"limit": {"timestamp_ms": millis(0)}}),
    ],
    *[
        tweet(0, "#a", timestamp_ms=bad)
        for bad in (None, "", "-1", "1" * 14, "12\n", " 12", "１２")
    ],
]
BAD_TIMES = [
    *[
        "",
        "soon",
        "2024-02-30T00:00:00.000Z",
        "2024-10-19T24:00:00.000Z",
        "2024-10-19T22:00:00Z",
    ],
    *[
        "2024-10-19 22:00:00.000Z",
        "2024-10-19T22:00:60.000Z",
        " 2024-10-19T22:00:00.000Z",
    ],
]
COUNTS = [
    "1",
    "2",
    "3",
    "7",
    "0",
    "-4",
    "+5",
    " 6 ",
    "007",
    str(2**63 - 1),
    str(-(2**63)),
]
BAD_COUNTS = ["", "x", "7.5", "1e3", str(2**63), "\t1", "1\n", "+ 1", "１"]


class _EdgeCaseGenerator(random.Random):
    def time(self) -> float:
        return self.choice(BOUNDARY_TIMES) + self.choice(OFFSETS)

    def entities(self) -> list[str]:
        return self.choices(ENTITIES, k=self.choice([0, 1, 1, 2, 3, 4, 14]))

    def stored_name(self) -> str:
        return self.choice([*map(str.lower, ENTITIES), "#Hot", "#STOP", "", "plain"])

    def maybe(self, value: object, probability: float = 0.85) -> object:
        return value if self.random() < probability else None

    def tweet_id(self) -> int:
        return BIG_ID + self.choice([0, self.randrange(200), self.randrange(200)])

    def document(self, time: float) -> str | None:
        if self.random() < 0.15:
            return self.choice(BROKEN_DOCUMENTS)
        tweet_entities = entity_lists(*self.entities())
        tweet_entities["hashtags"] += self.choice([[], [None], [{}, {"text": None}]])
        nested = {"timestamp_ms": "5", "entities": entity_lists("#unseen")}
        quoted = nested | {
            "entities": entity_lists(*self.entities()),
            "quoted_status": nested,
        }
        return tweet(
            time,
            timestamp_ms=self.choice([str, int])(millis(time)),
            id=self.maybe(self.tweet_id()),
            text=self.maybe(self.choice(TEXTS)),
            user=self.maybe({"screen_name": self.choice(AUTHORS)}),
            entities=self.maybe(
                {kind: self.maybe(names) for kind, names in tweet_entities.items()}
            ),
            quoted_status=self.maybe(self.choice([quoted, {}]), 0.3),
            retweeted_status=self.maybe(
                nested | {"id": self.maybe(self.tweet_id())}, 0.6
            ),
            in_reply_to_status_id=self.choice(
                [None, 0, -1, self.tweet_id(), self.tweet_id()]
            ),
        )

    def data(self, document: str | None) -> str | None:
        if document is None:
            return self.choice([None, "*lost*", "A", "/w==", "QQ==QQ=="])
        line_wrapped = base64.encodebytes(document.encode()).decode()
        return self.choice(
            [encode_base64(document), encode_base64(document).rstrip("="), line_wrapped]
        )

    def archive_row(self) -> tuple:
        time = self.time()
        created_at = self.maybe(at(self.choice([time, time, self.time()])))
        flags = [self.choice([True, False, None]) for _ in range(2)]
        text = self.maybe(self.choice(TEXTS))
        return (
            self.tweet_id(),
            created_at,
            self.choice(AUTHORS),
            *flags,
            text,
            self.document(time),
        )

    def record(self, row_id: int) -> tuple:
        time = self.time()
        return (
            row_id,
            at(time + self.choice(DELAYS)),
            self.maybe("k", 0.1),
            self.document(time),
        )

    def envelope(self, row_id: int) -> tuple:
        time = self.time()
        timestamp_attr = self.choice(
            [*[millis(time)] * 6, millis(self.time()), "0", "n/a", None]
        )
        return (
            row_id,
            at(time),
            self.data(self.document(time)),
            self.maybe((timestamp_attr,), 0.95),
        )

    def pull(self, row_id: int) -> tuple:
        entries = [
            self.maybe(("ack", self.maybe((self.data(self.document(self.time())),))))
            for _ in range(self.choice([0, 1, 1, 6, 10]))
        ]
        return row_id, at(self.time()), self.maybe(entries)

    def point(self) -> tuple:
        time = self.time() + self.choice([0, 0, 0, 0.000001])
        return self.stored_name(), at(time), self.choice([0, 1, 1, 2, 3, 9, 40, -7])

    def time_field(self) -> str:
        valid_time = line_time(
            self.choice(BOUNDARY_TIMES) + self.choice([0, 0, 10, 0.5])
        )
        return self.choice(
            [*[valid_time] * 8, valid_time[:-5] + "ωxyz😀", self.choice(BAD_TIMES)]
        )

    def count_line(self, row_id: int) -> tuple:
        line = f"{self.time_field()},{self.stored_name()},{self.choice(COUNTS + BAD_COUNTS)}"
        line = self.choice([*[line] * 12, None, "", ",,", line + ",", "a,b"])
        channel = self.choice(["live", "live", "recovery", "recovery", "Live"])
        return row_id, self.randrange(-2, 5), channel, at(0), line

    def push(self, row_id: int) -> tuple:
        counts = COUNTS * 20 + BAD_COUNTS
        pairs = [
            f",{self.stored_name()},{self.choice(counts)}"
            for _ in range(self.randrange(8))
        ]
        line = self.time_field() + "".join(pairs) + self.choice(["", "", ",#odd", ","])
        raw_json = json.dumps(
            {"message": {"data": base64.b64encode(line.encode()).decode()}}
        )
        malformed = [
            None,
            "",
            "=",
            raw_json[:-1],
            quote(raw_json)[:-2],
            '{"message": {}}',
            "[]",
            "%FF",
        ]
        body = self.choice(
            [
                push_body(line),
                push_body(line),
                raw_json,
                raw_json + "==",
                self.choice(malformed),
            ]
        )
        return row_id, at(self.choice(BOUNDARY_TIMES)), body

    def request(self, row_id: int) -> tuple:
        names = [
            self.maybe(self.stored_name())
            for _ in range(self.choice([0, 1, 3, 10, 11]))
        ]
        bounds = [
            f"{at(self.choice(BOUNDARY_TIMES) + self.choice([0, 2])):%Y-%m-%dT%H:%M:%SZ}"
            for _ in "ab"
        ]
        edge_case_bounds = [
            (bounds[0], ""),
            (None, bounds[1]),
            (bounds[0], self.choice(BAD_TIMES)),
        ]
        start, stop = self.choice(
            [bounds, *[sorted(bounds)] * 4, (None, None), ("", ""), *edge_case_bounds]
        )
        search = self.maybe(self.choice([" ", ", ", "", "é"]).join(self.entities()))
        kind = self.choices(["data", "search", "Data", "purge"], [30, 15, 2, 1])[0]
        requested_entities = self.maybe([*names[:-1], "#unknown"] if names else [])
        return row_id, at(0), kind, requested_entities, start, stop, search


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every table in the dataset, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)

    def sample_ids(size: int) -> list[int]:
        return generator.sample(range(-size, size), size)

    archive = [generator.archive_row() for _ in range(220)]
    envelopes = [generator.envelope(row_id) for row_id in sample_ids(100)]
    series = [generator.point() for _ in range(300)]
    series += [
        ("#huge", at(100), 2**63 - 1),
        ("#huge", at(170), 2**62),
        ("#early", at(-50), 1),
    ]
    series += [("#flat", at(600 * period), 2) for period in range(1, 49)] + [
        ("#zero", at(20), 0)
    ]
    members = [
        "#hot",
        "#a",
        "#a",
        "#flat",
        "#Hot",
        " #b",
        "",
        None,
        "#unknown",
        '#q"uote',
        "#été",
    ]
    return {
        "tweet_archive": archive + archive[:20],
        "tweet_topic": [generator.record(row_id) for row_id in sample_ids(260)],
        "tweet_envelopes": envelopes + envelopes[:10],
        "pull_responses": [generator.pull(row_id) for row_id in sample_ids(50)],
        "entity_series": series + series[:40] + series[:1] * 100,
        "series_snapshot": [generator.point() for _ in range(40)]
        + [("#gone", at(50), 1)] * 2,
        "count_lines": [generator.count_line(row_id) for row_id in sample_ids(300)],
        "top_pushes": [generator.push(row_id) for row_id in sample_ids(80)],
        "dashboard_requests": [generator.request(row_id) for row_id in sample_ids(120)],
        "entity_groups": [
            ("top", position, name) for position, name in enumerate(members, 1)
        ]
        + [
            ("a/b c", 1, "#hot"),
            ("a/b c", 3, "@ann"),
            ("bare", 1, "plain"),
            ("", 1, "#b"),
        ],
        "term_lists": [
            ("stop", "#STOP, #a,#Été,"),
            ("track", "#HOT,#b,,#b,#never, #c"),
            ("empty", ""),
            ("unset", None),
        ],
        "documents": list(enumerate([*TEXTS, None])),
    }
