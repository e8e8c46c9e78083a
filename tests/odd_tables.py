"""Small synthetic input tables consisting mostly of edge cases.

Values are sampled from short lists so that ties, duplicates and hot keys are common.
"""

import json
import random

from tests.building import at, file, make_search_page, make_response, run, make_video

IDS = (
    ["hot"] * 18
    + ["", "HOT", " hot", "é", "😀", "ｚ", None]
    + [f"v{n}" for n in range(60)]
)
TAGS = [
    *["python", "data", "web"] * 8,
    *[
        "Python3",
        "py-thon",
        "pythons",
        "Python Tutorial",
        "tutorials",
        "learn  the python",
    ],
    *[
        "machine learning",
        "Learning Machines",
        "data data",
        "c++",
        "r",
        "café",
        "PYTHONK",
    ],
    *[
        "",
        " ",
        "NULL",
        "007",
        " padded ",
        'say "hi", ok',
        "a\tb",
        "two\nlines",
        "cr\r\nlf",
        "\\",
    ],
    *["😀", "ｚ", "unknown-marker", "x" * 600 + "ing", None],
]
DURATIONS = [
    *[
        "PT1H2M3S",
        "PT90M",
        "PT45S",
        "PT45S",
        "P0D",
        "P",
        "P1DT",
        "P2W1DT1.5S",
        "PT007S",
    ],
    *[
        "P1M",
        "pt1m",
        "PT1M\n",
        " PT1M",
        "PT1.5H",
        "PT1S1M",
        "",
        None,
        "PT99999999999999999999S",
    ],
]
COUNTS = [
    "0",
    "0",
    "7",
    "7",
    "0042",
    "3000000000",
    "68719476737",
    None,
    "",
    " 12",
    "-1",
    "+1",
    "٣",
]
MONTHS = [
    "2023-11-05T00:00:00Z",
    "2023-12",
    "2024-01-31",
    "2024-03-99",
    "2024-13-01",
    "",
    None,
]
KEYWORDS = ["python", "python", "Python", "python ", "", "web"]
TOKENS = [None, None, "", "a", "b", "c"]
LAG_HOURS = [0, 0, 0, 1, 1.001, 30, 48, 48.001, 120, -60]


def generate_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pages = [_random_page(rng, page_id) for page_id in range(90)]
    responses = [
        _random_response(rng, response_id, rng.choice(pages))
        for response_id in range(-3, 220)
    ]
    sizes = [-1, 0, 1, 2, 5, 50, 50]
    categories = ["news", "news", "news", "News", "games", "", None]
    return {
        "search_pages": _with_duplicates(rng, pages),
        "video_responses": _with_duplicates(rng, responses),
        "search_runs": [
            run(
                n,
                rng.choice(KEYWORDS),
                rng.choice(sizes),
                rng.choice(sizes[:5]),
                at(n % 4),
            )
            for n in range(1, 18)
        ],
        "search_files": [
            file(n, _random_file_body(rng, rng.choice(pages[:8])["payload"]), at(n))
            for n in range(25)
        ],
        "video_files": [
            file(
                n,
                _random_file_body(
                    rng,
                    [row["payload"] for row in rng.sample(responses, rng.randrange(5))],
                ),
                at(n % 28),
                search_file_id=rng.choice([None, 3, 3, n, 99]),
            )
            for n in range(40)
        ],
        "video_labels": [
            {
                "label_id": n,
                "video_id": rng.choice([*IDS, "?"]),
                "category": rng.choice(categories),
            }
            for n in range(160)
        ],
        "stop_words": [
            {"word": word} for word in ("the", "the", "Data", " web", "", None, "it's")
        ],
        "preset_centres": [
            {"category_code": code, "term": term, "weight": weight}
            for code, term, weight in [
                (7, "data", 0.5),
                (7, "machin learn", 0.25),
                (-2, "web", 0.5),
                (-2, "nowhere", 0.25),
                (3, "learn", 0.75),
                (3, "c", 0.5),
                (3, "data", -0.25),
                (11, "nowhere", 9.0),
            ]
        ],
    }


def _random_video(rng):
    item = make_video(
        rng.choice(IDS),
        rng.choice(
            [None, [], *(rng.choices(TAGS, k=size) for size in (1, 3, 6, 6, 9, 12))]
        ),
        rng.choice(DURATIONS),
        rng.choices(COUNTS, k=5),
        rng.choice([None, [], [None], ["t/A", "t/A"], ["t/A", "t/a", None], [""]]),
        title=rng.choice([None, "", "Pythonic", "[live] {x}", "true", "a b"]),
        channelId=rng.choice([None, "", "big", "big", "Big"]),
        publishedAt=rng.choice(MONTHS),
    )
    return rng.choice([item] * 8 + [None, {"id": item["id"]}])


def _random_response(rng, response_id, source_page):
    hits = (source_page["payload"] or {}).get("items") or [None]
    hours = (source_page["fetched_at"] - at()).total_seconds() / 3600 + rng.choice(
        [0, 0.5, 1, 1.01, -1]
    )
    items = [_random_video(rng) for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))]
    return make_response(
        response_id,
        page_id=source_page["page_id"],
        keyword=rng.choice(KEYWORDS),
        requested_id=(rng.choice(hits) or {"id": {"videoId": "v1"}})["id"]["videoId"],
        fetched_at=at(hours=hours),
        landed_at=at(hours=hours + rng.choice(LAG_HOURS)),
        payload=rng.choice([{"items": items}] * 10 + [None, {"items": None}]),
    )


def _random_page(rng, page_id):
    row = make_search_page(
        page_id,
        rng.choices([*IDS, "lost1", "lost2"], k=rng.randrange(6)),
        run_id=rng.randrange(17),
        token=rng.choice(TOKENS),
        next_token=rng.choice([*TOKENS[1:], "a", "b", "z"]),
        fetched_at=at(rng.randrange(28), microseconds=rng.choice([0, 0, -1])),
    )
    row["payload"]["items"] += rng.choice([[], [], [None]])
    return rng.choice([row] * 10 + [{**row, "payload": None}, {**row, "payload": {}}])


def _random_file_body(rng, document):
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    malformed_bodies = [
        None,
        " \n",
        text[:-1],
        "<html>",
        '{"error": 403}',
        text + " x",
        "[]",
        "{}",
    ]
    return text if rng.random() < 0.65 else rng.choice(malformed_bodies)


def _with_duplicates(rng, rows):
    duplicated_rows = [*rows, *rng.choices(rows, k=len(rows) // 8), *[rows[5]] * 12]
    rng.shuffle(duplicated_rows)
    return duplicated_rows
