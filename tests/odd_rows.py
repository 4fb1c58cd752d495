"""Edge-case rows to append to the sample tables. All rows, including the corrupt lines, are synthetic test data."""

import math
from datetime import datetime, timedelta, timezone

EDGE_CASE_IDS = [
    "",
    " ",
    " lead",
    "trail ",
    'qu"ote',
    "com,ma",
    "new\nline",
    "back\\slash",
    "#hash",
    "Ａ",
    "😀",
    "twin",
]
_STARS = [1.0, 4.5, 2.0, 5.0, 0.0, 3.5, -1.0]
_LARGE_OFFSET = 10**12
_MIDNIGHT = datetime(2024, 3, 10, tzinfo=timezone.utc)
_DAY = timedelta(days=1)
_TICK = timedelta(microseconds=1)


def _lines(rows, first=_LARGE_OFFSET):
    return [(first + 3 * index, *row) for index, row in enumerate(rows)]


# Each edge-case ID is used as both a user ID and a business ID.
_CLIQUE = [
    (user, business, _STARS[(i * j + i) % len(_STARS)])
    for i, user in enumerate(EDGE_CASE_IDS)
    for j, business in enumerate(EDGE_CASE_IDS)
    if (i + j) % 4
]
_INVALID_RATINGS = [
    ("twin", " ", math.nan),
    ("twin", "😀", math.inf),
    ("only bad", "twin", -math.inf),
    ("twin", "only bad", None),
    (None, "twin", 3.0),
    ("twin", None, 3.0),
]
_CHAIN = [
    (f"walker {i}", f"stop {(i + step) * 17 % 41}", 3.0)
    for i in range(40)
    for step in (0, 1)
]

EDGE_CASE_ROWS = {
    "ratings_train": _lines(
        [
            *_CLIQUE,
            *_CHAIN,
            *[("echo", "twin", 2.0)] * 2_100,
            ("echo", "twin", 5.0),
            *_INVALID_RATINGS,
        ]
    ),
    "ratings_val": _lines(
        [(u, b, 5.0 - s) for u, b, s in _CLIQUE[::3]] + _CLIQUE[::7] + _INVALID_RATINGS,
        first=-_LARGE_OFFSET,
    ),
    "score_pairs": _lines(
        [
            (u, b)
            for u in [*EDGE_CASE_IDS, "only bad", None]
            for b in [*EDGE_CASE_IDS, "twin", "unheard", None]
        ]
    ),
    "user_profiles": [
        {"user_id": "twin"},
        {"user_id": "", "average_stars": math.nan, "elite": "", "friends": ", "},
        {
            "user_id": "😀",
            "average_stars": math.inf,
            "review_count": -3,
            "elite": "None",
            "friends": "None, None",
        },
        {"user_id": "trail ", "average_stars": 2.5, "friends": "a,b, a, "},
    ],
    "business_profiles": [
        {"business_id": "twin"},
        {"business_id": "", "stars": math.nan, "attributes": "[]", "categories": ""},
        {
            "business_id": " ",
            "latitude": -math.inf,
            "attributes": "not json",
            "categories": ", , ",
        },
        {
            "business_id": "Ａ",
            "attributes": '{"BusinessAcceptsCreditCards":"True"} tail',
            "categories": "Ａ, 😀, Ａ",
        },
        {
            "business_id": "😀",
            "attributes": '{"BusinessAcceptsCreditCards":true,"a.b":"True"}',
            "categories": "😀",
        },
        {
            "business_id": "#hash",
            "attributes": '[{"BusinessAcceptsCreditCards":"True"}]',
            "categories": "a,b",
        },
        {
            "business_id": "com,ma",
            "attributes": ' { "BusinessAcceptsCreditCards" : "Tru\\u0065", "end": null } ',
        },
        {
            "business_id": " lead",
            "attributes": '{"in":{"BusinessAcceptsCreditCards":"True"},"":"True"}',
        },
        {"business_id": "trail ", "attributes": "null", "categories": "noCategory"},
    ],
    "photos": [
        ("p", "twin", "food"),
        ("p", "twin", "food"),
        ("q", None, "food"),
        ("r", "", "Food"),
        ("s", "", None),
    ],
    "rating_feed": [
        (_LARGE_OFFSET, "twin", "twin", 1.0, _MIDNIGHT, _MIDNIGHT + _DAY),
        (_LARGE_OFFSET, "twin", "twin", 1.0, _MIDNIGHT, _MIDNIGHT + _DAY),
        (_LARGE_OFFSET + 1, "twin", "twin", 2.0, _MIDNIGHT, _MIDNIGHT + _DAY + _TICK),
        (
            _LARGE_OFFSET + 2,
            "twin",
            "twin",
            3.0,
            _MIDNIGHT - _TICK,
            _MIDNIGHT + 400 * _DAY,
        ),
        (_LARGE_OFFSET + 3, "twin", "twin", math.nan, _MIDNIGHT + _DAY, _MIDNIGHT),
        (
            _LARGE_OFFSET + 4,
            "",
            "unheard",
            4.0,
            datetime(1969, 12, 31, 12, tzinfo=timezone.utc),
            _MIDNIGHT,
        ),
    ],
    "csv_lines": _lines(
        [
            ("odd.csv", "train", line)
            for line in (
                "a,b,1",
                "a,b,1",
                "a,b,1 ",
                '"a",b,+.5e1',
                "a, b,5.",
                "a,c,1e999",
            )
        ]
        + [
            ("odd.csv", "train", line)
            for line in (
                "a,c,4d",
                "a,c,0x10",
                "a,c,\t4",
                "a,c,Infinity",
                " , ,-2",
                "a,c",
            )
        ]
        + [
            ("odd.csv", "pairs", line)
            for line in ("", "a,b,1", "", '"a", b', " , ", "a", ",b", "#a,b\\")
        ]
        + [("alone.csv", "val", "header only"), ("odd.csv", "notes", "a,b,1")]
    ),
    "json_lines": _lines(
        [
            ("odd.json", "user", '{"user_id":"twin","average_stars":4,"fans":-1}'),
            ("a.json", "user", '{"user_id":"twin","elite":"from an earlier file"}'),
            ("odd.json", "user", '{"user_id":"u","fans":1.0}'),
            ("odd.json", "user", '{"user_id":7}'),
            ("odd.json", "user", '{"user_id":"u"} {"user_id":"v"}'),
            (
                "odd.json",
                "user",
                ' {"elite":"\\u00e4\\n", "user_id" : " ", "Fans":"x"} ',
            ),
            (
                "odd.json",
                "business",
                '{"business_id":"twin","stars":2e0,"attributes":{}}',
            ),
            ("odd.json", "business", '{"business_id":"b","attributes":"{}"}'),
            (
                "odd.json",
                "business",
                '{"business_id":"b","attributes":{"BusinessAcceptsCreditCards":true}}',
            ),
            ("odd.json", "photo", '[{"business_id":"b"}]'),
            ("odd.json", "photo", '{"business_id":"b","label":false}'),
            ("odd.json", "photo", '{"business_id":"b"}'),
        ]
    ),
}
