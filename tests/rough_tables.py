"""Small test tables with edge-case values and data skew: one key holds a third of the rows.

All data is synthetic, including the respondents, their answers and the deliberately corrupted CSV text.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from rarefit.sources.tables import ANSWERS, FEATURES
from tests.support import write_table

NAN, INF = math.nan, math.inf
START_TIME = datetime(2025, 12, 30, 22, tzinfo=UTC)

CATEGORICAL_LEVELS = {
    **dict.fromkeys(FEATURES.categorical, ("No", "Yes")),
    "smoking": ("No", "Yes", "yes", "No "),
    "race": (
        "White",
        "a/b",
        'said "x", then \\',
        "it's ${HOME} `b`.c",
        "～",
        "\U0001f600",
        "é",
        "é",
    ),
    "gen_health": ("Good", "Poor", "", "NA", "#1", "two\nlines", "cr\r\nlf\r"),
    "asthma": ("No",),
}

VALID_NUMERIC_STRINGS = ("+7", "7.", ".5", "-1E-2", "007")
INVALID_NUMERIC_STRINGS = (
    " 7",
    "7\n",
    "1e",
    "0x7",
    "7d",
    "Infinity",
    "\N{ARABIC-INDIC DIGIT SEVEN}",
)


def generate_form(rng: random.Random, gaps: float = 0.02) -> dict:
    """Generate one survey form whose outcome depends on BMI and stroke.

    ``gaps`` is the probability of replacing each answer with a missing or invalid value.
    """
    answers = {name: rng.choice(levels) for name, levels in CATEGORICAL_LEVELS.items()}
    answers |= {
        "bmi": round(rng.gauss(27, 5), 1),
        "physical_health": float(rng.choice((0, 0, 0, 2, 30))),
        "mental_health": rng.choice((-0.0, 0.0, 1 / 3, 1e-7)),
        "sleep_time": 7.1,
    }
    log_odds = 0.3 * (answers["bmi"] - 30) + 2 * (answers["stroke"] == "Yes") - 1.5
    answers["heart_disease"] = (
        "Yes" if rng.random() < 1 / (1 + math.exp(-log_odds)) else "No"
    )
    for name in ANSWERS:
        if rng.random() < gaps:
            answers[name] = (
                rng.choice((None, NAN, INF, -INF)) if name in FEATURES.numeric else None
            )
    if rng.random() < gaps:
        answers["heart_disease"] = rng.choice(("yes", " Yes", "", "Unknown"))
    return answers


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice((START_TIME, START_TIME.replace(year=1969))) + timedelta(
        hours=rng.randrange(40)
    )


def generate_survey_responses(rng: random.Random, size: int) -> list[dict]:
    ids = [
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        *rng.sample(range(-size, 3 * size), size - 3),
    ]
    repeated_form = generate_form(rng, gaps=0)
    return [
        {
            "row_id": row_id,
            "site_id": rng.choice((7, 7, 7, 8, 9, -1, 10, None, 100 + i)),
            "answered_at": rng.choice(
                (None, _random_timestamp(rng), _random_timestamp(rng))
            ),
            **(
                generate_form(rng)
                if i % 3
                else repeated_form
                | {"heart_disease": rng.choice(("Yes", "No", "No", "No"))}
            ),
        }
        for i, row_id in enumerate(ids)
    ]


def generate_events(rng: random.Random, responses: list[dict], size: int) -> list[dict]:
    rows = []
    overrides = (
        [{}] * 6
        + [{"heart_disease": None}] * 4
        + [{"sex": "new", "asthma": "new"}, {"bmi": 1e6}]
    )
    for event_id in rng.sample(range(-50, 5 * size), size):
        response = rng.choice(responses)
        answers = rng.choice(
            (
                generate_form(rng),
                generate_form(rng),
                {name: response[name] for name in ANSWERS},
            )
        )
        rows.append(
            {
                "event_id": event_id,
                "row_id": rng.choice(
                    (5, response["row_id"], 10**6 + rng.randrange(size // 6))
                ),
                "site_id": rng.choice((7, 8, None)),
                "answered_at": rng.choice(
                    (None, response["answered_at"], _random_timestamp(rng))
                ),
                "received_at": _random_timestamp(rng),
                **answers,
                **rng.choice(overrides),
            }
        )
    return rows + [rows[0]] * (size // 2) + rng.sample(rows, 20)


def _format_csv_field(rng: random.Random, value: object) -> str:
    if value is None:
        return rng.choice(("", "NA", '"N/A"', "null", "None", '""'))
    text = str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if "," in text or '"' in text or rng.random() < 0.1
        else text
    )


def generate_csv_lines(rng: random.Random) -> list[dict]:
    columns_by_file = {
        1: list(ANSWERS),
        2: sorted(ANSWERS) + ["bmi", "remark"],
        3: [name for name in ANSWERS if name != "race"],
        4: [name for name in ANSWERS if name != "bmi"],
        5: list(FEATURES.names),
    }
    corruptions = [
        lambda text: None,
        lambda text: "",
        lambda text: text[:20],
        lambda text: text + ",",
        lambda text: text + '"',
        lambda text: '"a"b' + text,
        lambda text: ' "a"' + text,
        *(
            lambda text, literal=literal: text.replace("7.1", literal)
            for literal in VALID_NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS
        ),
    ]
    rows = []
    for file_id, columns in columns_by_file.items():
        header = ",".join(_format_csv_field(rng, name) for name in columns)
        rows += [(file_id, 1, header), (file_id, 0, header)]
        for line_no in range(2, 500 if file_id == 1 else 60):
            answers = generate_form(rng) | {
                "remark": rng.choice(("", 'say "hi", ' * 2000))
            }
            text = ",".join(
                _format_csv_field(rng, answers.pop(name, "junk")) for name in columns
            )
            rows.append(
                (
                    file_id,
                    line_no,
                    rng.choice(corruptions)(text) if rng.random() < 0.2 else text,
                )
            )
    rows += [
        (6, 2, rows[2][2]),
        (7, 1, ",".join(ANSWERS)),
        (8, 1, '"open'),
        (8, 2, "x"),
        (9, 1, None),
        (10, 1, ""),
    ]
    rows += [
        (11, 1, "a,,a,d"),
        (11, 2, "1,9223372036854775807,9223372036854775808,NA"),
        (11, 3, '"-2",+3,4,'),
    ]
    rows += [rows[5]] * 300 + rng.sample(rows, 30)
    rng.shuffle(rows)
    return [dict(zip(("file_id", "line_no", "line_text"), row)) for row in rows]


def scores(rng: random.Random, responses: list[dict], size: int) -> list[dict]:
    rows = []
    for score_id in rng.sample(range(-size, 9 * size), size):
        run_id = (
            1
            if rng.random() < 1 / 3
            else rng.choice((2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 99))
        )
        label = 1 if run_id == 3 else int(rng.random() < 0.4)
        margin = rng.gauss(label - 0.5, 1)
        base_probability = 1 / (1 + math.exp(-margin))
        probability = {
            2: round(base_probability, 1),
            4: 0.5,
            5: 0.5 + margin * 1e-12,
            6: float(round(margin)),
        }.get(run_id, base_probability)
        row = {
            "score_id": score_id,
            "run_id": run_id,
            "row_id": rng.choice(
                [responses[5]["row_id"], rng.choice(responses)["row_id"]] * 3
                + [None, -7777]
            ),
            "scored_at": _random_timestamp(rng),
            "label": label,
            "prediction": 0 if run_id == 4 else int(margin > 0.2),
            "probability": probability,
            "margin": {10: 2.5, 11: 1e6 + 1000 * label}.get(run_id, margin),
        }
        overrides = [
            {"label": -1},
            {"label": None},
            {"prediction": None},
            {"prediction": 2},
            {"margin": NAN},
        ]
        overrides += [
            {"probability": value} for value in (None, NAN, INF, -0.0, 0.0, 1.0)
        ]
        rows.append(row | (rng.choice(overrides) if rng.random() < 0.1 else {}))
    return [*rows, {"score_id": 10 * size, "run_id": 13, "scored_at": START_TIME}]


# (run_id, search_id, model_kind, candidate_no, fold); runs 12 and 14 have no scores.
RUNS = [
    *((run_id, 1, "logreg", None, None) for run_id in (1, 2, 3, 12)),
    (4, 1, "knn", 3, 0),
    (5, 1, "knn", 3, 0),
    (6, 1, "knn", 1, 1),
    (14, 1, "knn", 1, 2),
    (7, 2, "svm", 1, 0),
    (8, 2, "svm", 1, 1),
    (9, 2, "svm", None, 1),
    (10, 3, "svm", 5, 0),
    (11, 4, "svm", 0, 0),
]

GRIDS = [
    *(
        (1, "a", value_no, value)
        for value_no, value in ((7, "x"), (-1, None), (3, "x"))
    ),
    *((1, "B", value_no, value) for value_no, value in ((0, "1"), (5, "2"))),
    (1, "c", 0, "only"),
    (2, "C", 1, "1"),
    (2, "C", 2, None),
    (3, "C", 0, "1"),
]

# Model 2 has no terms, 3 has non-finite weights, and 4 has margins of exactly 0.
MODELS = [
    (1, -0.5, -1.3, 0.2),
    (2, 0.25, -1.0, 0.0),
    (3, 0.0, -1.0, 0.0),
    (4, -1.0, 900.0, 0.0),
]

# (model_id, feature, column_name, level_name, center, spread, weight)
TERMS = [
    (1, "bmi", "bmi", None, 27.0, 5.0, 1.0),
    (1, "bmi again", "bmi", "ignored", 30.0, 10.0, 0.5),
    (1, "physical_health", "physical_health", None, 2.0, 0.0, 0.01),
    (1, "stroke_Yes", "stroke", "Yes", 0.0, 1.0, 1.1),
    (1, "stroke_Yes again", "stroke", "Yes", 9.0, 9.0, 0.4),
    (1, "smoking_yes", "smoking", "yes", 0.0, 1.0, 0.0),
    (1, "smoking_Yes", "smoking", "Yes", 0.0, 1.0, -0.0),
    (1, 'race_said "x", then \\', "race", 'said "x", then \\', 0.0, 1.0, -0.3),
    (1, "sex_", "sex", None, 0.0, 1.0, 5.0),
    (1, "height", "height", None, 0.0, 1.0, 5.0),
    (3, "sex_never", "sex", "never", 0.0, 1.0, NAN),
    (3, "sex_Yes", "sex", "Yes", 0.0, 1.0, -INF),
    (4, "stroke_Yes", "stroke", "Yes", 0.0, 1.0, 1.0),
    (4, "sex_Yes", "sex", "Yes", 0.0, 1.0, 1.0),
    (5, "bmi", "bmi", None, 0.0, 1.0, 1.0),
]

CODEBOOK = [
    ("heart_disease", ["No", "Yes", None], None, None),
    ("smoking", ["No", "Yes"], 0.0, 1.0),
    ("race", None, None, None),
    ("bmi", ["ignored"], 18.0, 35.0),
    ("physical_health", None, NAN, 30.0),
    ("mental_health", None, 0.0, NAN),
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    responses = generate_survey_responses(rng, 900)
    panel = [
        {"sample_id": row["row_id"], **row}
        for row in generate_survey_responses(rng, 200) + responses[3:9]
    ]
    tables = {
        "survey_responses": responses,
        "training_panel": list({row["sample_id"]: row for row in panel}.values()),
        "intake_events": generate_events(rng, responses, 300),
        "survey_lines": generate_csv_lines(rng),
        "run_scores": scores(rng, responses, 2000),
        "model_runs": RUNS,
        "search_grids": GRIDS,
        "linear_models": [(model_id, "logreg", *rest) for model_id, *rest in MODELS],
        "model_terms": TERMS,
        "codebook": CODEBOOK,
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)
