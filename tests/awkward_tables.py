"""Small edge-case versions of the standard tables. All data is synthetic, including names, cards and corrupted text.

One hot user makes half of all payments, many with identical timestamps, as duplicates, or in one long sequence.
Timestamps fall on clock boundaries, on window and delay limits, and in New York's daylight saving gap. Every
nullable column contains at least one null.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow as pa

from riskloom.schema import COMPONENTS, PAYMENT_FEATURES, TABLES
from tests.support import START, at

HOT_USER_ID = 1
MICROSECOND = timedelta(microseconds=1)

_AMOUNTS = [
    0.0,
    0.1,
    0.1,
    0.1,
    1.0,
    9.99,
    10.0,
    50.0,
    100.0,
    200.0,
    500.0,
    500.01,
    -25.5,
    1.005,
    123456.78,
]
_GAPS = [0, 0, 0.5, 2, 2.000001, 60, 60.000001, 300, 3600, 3600.000001, 21600]
_DELAYS = [0, 0, 0.2, 0.2, 0.2, 1, 240, 1800, 3600, 3600.000001, 9000, 90000, -0.000001]
_SCORES = [0.0, 0.5, 0.7, 0.8, 0.9, 1.0, 0.87345, 0.70005, 1 / 3, 10 / 99, 0.02]
_EDGE_CASE_CSV_FIELDS = [
    "",
    " 1.5 ",
    '"2.5"',
    '""',
    "1e3",
    "+.5",
    "7.",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    '"1,5"',
    "1d",
    "1 2",
]
_EDGE_CASE_JSON_VALUES = [None, "12", "", True, [1], {"amount": 1}, 3, 2.5]
_INVALID_TIMESTAMPS = [
    "2025-02-30T10:00:00",
    "2025-03-04 10:11:12",
    "2025-03-04T10:11:12Z",
    "2025-03-04T24:00:00",
    "2025-03-04",
]


def write_all_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    tables = {
        "card_txns": transactions,
        "card_history": _generate_history(rng),
        "history_lines": _generate_history_lines(rng),
        "topic_messages": _generate_messages(rng),
        "model_scores": _generate_scores(rng, transactions),
        "alert_lines": _generate_alert_lines(rng, transactions),
        "cardholders": _generate_cardholders(),
        "erasure_requests": [
            {
                "request_id": request_id,
                "user_id": user_id,
                "requested_at": at(days=request_id),
            }
            for request_id, user_id in enumerate([HOT_USER_ID, 3, 3, None, 999])
        ],
        "saved_models": _generate_models(rng),
        "model_rollouts": _generate_rollouts(),
        "message_outcomes": _generate_outcomes(random.Random(seed)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    terms_type = "struct(feature string, weight double, std double)[]"
    ddl_parts = TABLES[name].replace("timestamp_ntz", "timestamp").partition("array<")
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE TABLE typed ({ddl_parts[0]}{terms_type if ddl_parts[1] else ''})"
        )
        if rows:
            connection.register("given", pa.Table.from_pylist(rows)).sql(
                "INSERT INTO typed BY NAME FROM given"
            )
        connection.table("typed").write_parquet(str(folder / f"{name}.parquet"))


def _generate_payments(rng: random.Random) -> list[dict]:
    events = []
    for user_id in [HOT_USER_ID, HOT_USER_ID, -4, 0, *range(2, 9)]:
        for start_time in (
            at(hours=6),
            at(days=6, hours=1, minutes=55),
            at(days=7, hours=23),
            at(days=10),
        ):
            event_time = start_time
            for _ in range(14):
                events.append((user_id, event_time))
                event_time += timedelta(seconds=rng.choice(_GAPS))
    events += [(HOT_USER_ID, at(days=6, hours=2, minutes=30))] * 90
    events += [
        (HOT_USER_ID, at(days=8, seconds=-100 + 2 * step)) for step in range(120)
    ]
    events.append((77, at(days=3)))

    payments = []
    for user_id, event_time in events:
        is_fraud = rng.random() < 0.1
        payments.append(
            {
                "transaction_id": f"T{int((event_time - START).total_seconds())}{rng.choice(['', '', 'é', ' '])}",
                "user_id": user_id,
                "event_time": event_time,
                "amount": (
                    0.1
                    if user_id == 2
                    else rng.choice([*_AMOUNTS, round(rng.uniform(0, 900), 2)])
                ),
                **{
                    name: round(rng.gauss(-1.5 * is_fraud, 1), 3) for name in COMPONENTS
                },
                "v28": 0.25,
                "merchant_id": rng.choice([1, 1, 1, 2, 3, rng.randrange(200)]),
                "fraud_class": int(is_fraud),
            }
        )
        if rng.random() < 0.15:
            payments[-1][
                rng.choice([*list(payments[-1])[:6], "merchant_id", "fraud_class"])
            ] = None
    return payments + rng.choices(payments, k=40) + [payments[20]] * 110


def _omit_keys(row: dict, *keys: str) -> dict:
    return {key: value for key, value in row.items() if key not in keys}


def _generate_transactions(rng: random.Random) -> list[dict]:
    payments = _generate_payments(rng)
    rng.shuffle(payments)
    return [
        {
            "record_id": record_id,
            **_omit_keys(payment, "fraud_class"),
            "country": rng.choice(["XA"] * 30 + [" xa ", "Xb", "XC", "", "  ", None]),
            "received_at": (payment["event_time"] or at(days=7))
            + timedelta(seconds=rng.choice(_DELAYS)),
        }
        for record_id, payment in enumerate(payments, start=-3)
    ]


def _generate_history(rng: random.Random) -> list[dict]:
    payments = _generate_payments(rng)
    rng.shuffle(payments)
    return [
        {
            "row_id": row_id,
            "time_s": payment["event_time"]
            and (payment["event_time"] - START).total_seconds(),
            **_omit_keys(payment, "transaction_id", "event_time"),
        }
        for row_id, payment in enumerate(payments, start=-3)
    ]


def _generate_history_lines(rng: random.Random) -> list[dict]:
    lines = [
        ",".join(
            f'"{name}"'
            for name in ["Time", *map(str.upper, COMPONENTS), "Amount", "Class"]
        ),
        "",
        " \r",
    ]
    for index in range(200):
        fields = [str(index), *(f"{rng.gauss(0, 50):.2f}" for _ in PAYMENT_FEATURES)]
        fields.append(rng.choice(['"0"', '"0"', "0", '"1"', "", "2"]))
        if rng.random() < 0.5:
            fields[rng.choice([0, 1, 29])] = rng.choice(_EDGE_CASE_CSV_FIELDS)
        lines.append(
            ",".join(fields[: rng.choice([31] * 9 + [30])])
            + rng.choice([""] * 8 + ["\r", ",1"])
        )
    quoted_comma_lines = [
        "1," * 29 + '"12,1"',
        '"' + "1," * 30 + '1"',
        '"1,2",' + "1," * 28 + "1",
    ]
    numbered_lines = enumerate(lines + lines[3:9] + quoted_comma_lines)
    return [
        {"line_id": index, "file_name": f"part {index % 3}.csv", "line_text": text}
        for index, text in numbered_lines
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = []
    for row in _generate_transactions(rng):
        payload = {
            "transaction_id": rng.choice(
                [row["transaction_id"]] * 20 + ["", 'a "b",\nc']
            ),
            "user_id": row["user_id"],
            "timestamp": row["event_time"] and row["event_time"].isoformat(),
            "amount": row["amount"],
            **{name.upper(): row[name] for name in COMPONENTS},
        }
        if rng.random() < 0.08:
            edge_case_value = rng.choice(_EDGE_CASE_JSON_VALUES)
            payload[
                rng.choice(
                    ["transaction_id", "user_id", "timestamp", "amount", "V3", "x"]
                )
            ] = edge_case_value
        if rng.random() < 0.02:
            payload["timestamp"] = rng.choice(_INVALID_TIMESTAMPS)
        text = json.dumps(
            payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        corrupted_payloads = [
            f"[{text}]",
            text[:-9],
            text * 2,
            f"{text},{text}",
            f"{text}] x",
            text.lower(),
        ]
        invalid_payloads = [None, "", "null", "{}", *corrupted_payloads]
        messages.append(
            {
                "message_id": row["record_id"],
                "topic_partition": rng.randrange(3),
                "received_at": row["received_at"],
                "payload": (
                    rng.choice(invalid_payloads) if rng.random() < 0.06 else text
                ),
            }
        )
    return messages


def _generate_outcomes(rng: random.Random) -> list[dict]:
    """Generate outcome reports with early, late or tied timestamps, conflicting or null labels, and unmatched IDs."""
    return [
        {
            "outcome_id": outcome_id,
            "message_id": rng.randrange(-10, 1100),
            "reported_at": at(days=rng.choice([0, 9, 40])),
        }
        | {"fraud_class": rng.choice([0, 0, 1, None])}
        for outcome_id in range(1500)
    ]


def _generate_scores(rng: random.Random, transactions: list[dict]) -> list[dict]:
    def make_score(
        row: dict, model_name: str, probability: float | None, label: int | None
    ) -> dict:
        txn_fields = {
            name: row[name]
            for name in (
                "record_id",
                "transaction_id",
                "user_id",
                "event_time",
                "amount",
            )
        }
        score_fields = {
            "fraud_probability": probability,
            "scored_at": row["received_at"],
            "fraud_class": label,
        }
        return {**txn_fields, "model_name": model_name, **score_fields}

    scores = []
    for row in transactions[:500]:
        label = rng.choice([0, 0, 0, 0, 1, None])
        signal = (label or 0) if row["received_at"] < at(days=7) else rng.random()
        scores += [
            make_score(row, "logistic_regression", (rng.random() + signal) / 2, label),
            make_score(row, "boosted_trees", rng.choice([*_SCORES, None]), label),
        ]
    scores += [make_score(row, "Boosted_Trees", 0.5, 0) for row in transactions[:30]]
    scores += [
        make_score(row, "only fraud", rng.choice(_SCORES), 1)
        for row in transactions[:4]
    ]
    return scores + rng.choices(scores, k=60) + [scores[0]] * 200


def _generate_alert_lines(rng: random.Random, transactions: list[dict]) -> list[dict]:
    valid = [
        f"{row['received_at']}: {row['transaction_id']} - Risk: {rng.random():.2%}"
        for row in transactions[:150]
    ]
    malformed = [
        "",
        f" {valid[0]}",
        f"{valid[0]}\r",
        valid[0] + valid[1],
        valid[0][:25],
        valid[0].lower(),
        "2025-02-30 10:00:00: T1 - Risk: 90.00%",
        "2025-03-04 24:00:00: T1 - Risk: 90.00%",
        "2025-03-04 10:00:00.123: T1 - Risk: 90.00%",
        "2025-03-04 10:00:00: T1 - Risk: nan%",
    ]
    tied = [
        f"2025-04-01 00:00:00: {txn_id} - Risk: 100.00%"
        for txn_id in ["None", "unknown"] * 6
    ]
    return [
        {"line_id": line_id, "line_text": text}
        for line_id, text in enumerate(valid + valid[:9] + malformed + tied)
    ]


def _generate_cardholders() -> list[dict]:
    columns = (
        "user_id",
        "full_name",
        "email",
        "card_number",
        "segment",
        "home_country",
        "support_note",
    )
    note = "note\n" * 2000
    accounts = [
        (
            HOT_USER_ID,
            "Zoë Ñandú 测试",
            " Pool@Example.test ",
            "0000-1111 2222-3333",
            " Retail",
            "xa ",
            note,
        ),
        (2, "Ann Example", "pool@example.test", "123", "RETAIL ", "XB", ""),
        (3, "Ann Example", "  ", "no digits", "", "", " padded "),
        (4, None, None, None, None, None, None),
        (5, "", "five@example.test", "0000", "alone", "XA", None),
        (6, "Bo Sample", "six@example.test", "00001", "Unknown", "XA", None),
        (
            500,
            "Never Paid",
            "idle@example.test",
            "0000111122224444",
            "retail",
            "XC",
            None,
        ),
    ]
    return [dict(zip(columns, account, strict=True)) for account in accounts]


def _generate_models(rng: random.Random) -> list[dict]:
    def make_model(version: int, feature_set: str, features: list[str]) -> dict:
        terms = [
            {"feature": name, "weight": rng.uniform(-0.6, 0.1), "std": 1.1}
            for name in features
        ]
        terms.append({"feature": "amount", "weight": 0.4, "std": 250.0})
        return {
            "model_version": version,
            "feature_set": feature_set,
            "intercept": -1.0,
            "terms": terms,
        }

    live_features = [
        "v2",
        "v9",
        "v10",
        "day_of_week",
        "amount_zscore",
        "high_velocity_flag",
    ]
    return [
        make_model(1, "plain", ["v3", "v4"]),
        make_model(2, "velocity", ["hour_of_day"]),
        make_model(5, "plain", list(COMPONENTS[:12])),
        make_model(9, "velocity", live_features),
    ]


def _generate_rollouts() -> list[dict]:
    columns = ("rollout_id", "live_from", "model_version", "threshold", "reason")
    rollouts = [
        (4, at(hours=7), 1, 0.7, "promote"),
        (2, at(days=6, hours=2, minutes=30), 1, 0.5, "promote"),
        (3, at(days=6, hours=2, minutes=30), 5, 0.6, "promote"),
        (1, at(days=8), 9, 0.7, "promote"),
        (5, at(days=8, hours=9), 404, 0.7, "promote"),
        (6, at(days=10) + MICROSECOND, 1, 0.9, "rollback"),
        (7, at(days=400), 5, 0.7, "promote"),
    ]
    return [dict(zip(columns, rollout, strict=True)) for rollout in rollouts]
