"""A small edge-case dataset with frequent nulls, ties, duplicates and hot keys.

All of the data, including the malformed lines, is synthetic.
"""

import csv
import io
import math
import random

import pyarrow.parquet as pq

from plaudit.sources.inputs import INPUT_SCHEMAS
from tests.helpers import HEADER, DEFAULT_REVIEW, make_arrow_table

DICTIONARY = {
    "great": 50,
    "treat": 50,
    "grate": 5,
    "fun": 40,
    "story": 30,
    "stork": 90,
    "boring": 20,
    "mess": 10,
    "never": 60,
    "not": 70,
    "don't": 15,
    "controls": 8,
    "music": 8,
}
WEIGHTS = {
    "great": 20,
    "fun": 10,
    "boring": -20,
    "mess": -10,
    "story": 0,
    "meh": -1,
    "not_great": -7,
    "not_boring": 5,
}

EDGE_CASE_TEXTS = [
    "",
    "  ",
    "?!...",
    "null",
    "👍👍",
    'She said "great", twice\\',
    "Great\r\nboring\n\n fun\t",
    "don’t great. don't great",
    "café 𝐠𝐫𝐞𝐚𝐭 grea𝐭",
    "很好玩。不错！",
    "x" * 3000 + " fun",
    "3.5 stars",
]
WORDS = [
    "Great",
    "graet",
    "FUN",
    "story",
    "boring",
    "borng",
    "mess",
    "not",
    "nevre",
    "wasn't",
    "meh",
    "zzzz",
    "music",
]
TIMESTAMPS = [0, 1, 4_102_444_800, *range(1_597_000_000, 1_604_000_000, 400_000)]
BAD_FIELDS = [
    "",
    "x",
    "1.5",
    "1e3",
    " 7\t",
    "+010",
    "YES",
    "n",
    "2",
    "NaN",
    "inf",
    "1d",
    "4294967296",
    "9" * 20,
]


def make_edge_case_review(rng, row_index):
    def sample_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    review_text = "".join(
        rng.choice(WORDS) + rng.choice("    ,.!\n") for _ in range(rng.randint(1, 12))
    )
    review = DEFAULT_REVIEW | {
        "app_id": sample_skewed(10, range(-2, 25)),
        "app_name": rng.choice(["Orbit", "Orbit", "Orbit, Inc", ""]),
        "review_id": sample_skewed(501, range(200)),
        "lang": rng.choice(
            ["english", "english", "English", "french", " english", "unknown"]
        ),
        "review": rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.25 else review_text,
        "timestamp_created": sample_skewed(1_600_041_599, TIMESTAMPS),
        "timestamp_updated": rng.choice([0, 5, 5, 6, 9_000_000_000]),
        "recommended": rng.random() < 0.45,
        "votes_helpful": rng.choice([-1, 0, 0, 0, 3, 2**31 - 1]),
        "store_purchase": rng.random() < 0.5,
        "received_for_free": rng.random() < 0.2,
        "author_id": 90_000_000_000_000_000 + sample_skewed(1, range(30)),
        "author_playtime_forever": rng.choice([1.5, math.nan, 1e300]),
        "author_playtime_at_review": sample_skewed(
            60.0, [math.nan, math.inf, -1.0, 0.0, *map(float, range(1, 200, 7))]
        ),
    }
    return {
        name: None if rng.random() < 0.06 else value for name, value in review.items()
    } | {"row_index": row_index}


def make_edge_case_lines(rng, file_name, first_line_id):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    buffer.write(HEADER + "\n")
    for _ in range(70):
        review = make_edge_case_review(
            rng, rng.choice([7, rng.randrange(60), rng.randrange(60)])
        )
        fields = [
            DEFAULT_REVIEW[name] if value is None else value
            for name, value in review.items()
        ]
        fields = [
            str(value).replace("\r", "").replace("nan", "NaN") for value in fields
        ]
        if rng.random() < 0.4:
            fields[rng.randrange(23)] = rng.choice(BAD_FIELDS)
        writer.writerow([*fields, "extra"][: rng.choice([3, 19, 20, 24, *[23] * 20])])
        buffer.write(rng.choice(["\n", HEADER + "\n", *[""] * 30]))
    lines = buffer.getvalue().split("\n")[:-1]
    return [
        {
            "line_id": first_line_id + 300 * index,
            "file_name": file_name,
            "line_text": line,
        }
        for index, line in enumerate(lines)
    ]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    updates = [
        make_edge_case_review(
            rng, rng.choice([3, None, *rng.sample(range(250, 340), 4)])
        )
        | {"update_id": update_id, "batch_no": rng.choice([1, 2, 5])}
        for update_id in range(200)
    ]
    tables = {
        "reviews": [
            make_edge_case_review(rng, row_index) for row_index in range(-20, 300)
        ],
        "review_updates": updates + rng.choices(updates, k=30),
        "dump_lines": make_edge_case_lines(rng, "b.txt", 0)
        + make_edge_case_lines(rng, "a 1.txt", 1),
        "refresh_lines": [
            line | {"dump_no": dump_no}
            for first_line_id, (dump_no, name) in enumerate(
                [(2, "z.txt"), (2, "y.txt"), (10, "x.txt")]
            )
            for line in make_edge_case_lines(rng, name, first_line_id)
        ],
        "spelling_words": [
            {"word": word, "freq": freq} for word, freq in DICTIONARY.items()
        ],
        "sentiment_weights": [
            {"feature": feature, "weight": weight}
            for feature, weight in WEIGHTS.items()
        ],
        "aspect_words": [
            ("story", "story"),
            ("controls", "controls"),
            ("music", "sound"),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS[name]), f"{output_dir}/{name}.parquet"
        )
