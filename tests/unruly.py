"""Generate synthetic test data for a small greenhouse fleet, covering edge cases and data quality issues."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from coldframe.domain import CHANNELS, FEATURES
from tests.builders import NOW, TYPE_IDS, ago, make_registry, sensor_code, sensor_id

NBSP = "\N{NO-BREAK SPACE}"
ONE_MICROSECOND = timedelta(microseconds=1)


def _generate_registry(rng: Random) -> dict[str, list[dict]]:
    tables = make_registry(range(1, 9))
    crops = ["tomate", " Tomate", f"TOMATE{NBSP}", None, " ", "alface", "unknown"]
    tables["estufas"] = [
        {**row, "tipo_cultura": crop} for row, crop in zip(tables["estufas"], crops)
    ]
    tables["estufas"].append({**tables["estufas"][0], "id": 50})
    for row in tables["tipos_sensores"]:
        row.update(
            valor_min=rng.choice([None, 25, 10]),
            valor_max=rng.choice([None, 30, 99999999]),
        )
    for row_id, code in ((20, "umid_solo"), (21, "UMID_SOLO"), (22, " luz")):
        tables["tipos_sensores"].append(
            {**tables["tipos_sensores"][0], "id": row_id, "codigo": code}
        )
    edge_case_sensors = [
        (1, 20, "second soil"),
        (1, 21, " umid_solo "),
        (2, 22, ""),
        (2, 77, "\tno type"),
        (3, 7, "luz-1 "),
    ]
    for row_id, (greenhouse_id, type_id, code) in enumerate(
        edge_case_sensors, start=10
    ):
        row = {
            "id": row_id,
            "estufa_id": greenhouse_id,
            "tipo_sensor_id": type_id,
            "codigo_sensor": code,
        }
        tables["sensores"].append({**tables["sensores"][0], **row})
    tables["sensores"] = [
        row for row in tables["sensores"] if row["id"] != sensor_id("co2", 4)
    ]
    for row in tables["sensores"]:
        row["intervalo_leitura_segundos"] = rng.choice(
            [None, -5, 0, 1, 3, 60, 2**31 - 1]
        )
    return tables


def _generate_readings(rng: Random, sensors: list[dict]) -> list[dict]:
    events = []

    def add_burst(
        greenhouse_id: int | None, start: datetime, num_buckets: int, density: float
    ) -> None:
        sensor_ids = [
            row["id"] for row in sensors if row["estufa_id"] == greenhouse_id
        ] or [9001, 9002, -4]
        probabilities = {
            sensor: rng.choice([density, density, 0.08]) for sensor in sensor_ids
        }
        for i in range(2 * num_buckets):
            offset = rng.choice(
                [
                    timedelta(0),
                    timedelta(seconds=7.5),
                    timedelta(seconds=30) - ONE_MICROSECOND,
                ]
            )
            ts = start + timedelta(seconds=30 * (i // 2)) + offset
            events.extend(
                (sensor, ts)
                for sensor in sensor_ids
                if rng.random() < probabilities[sensor]
            )

    for greenhouse_id in (1, 2, None):
        for start in (
            ago(minutes=10),
            ago(minutes=66),
            ago(hours=15, minutes=6),
            ago(days=1, minutes=5),
        ):
            add_burst(greenhouse_id, start, 26, 0.6)
    add_burst(1, ago(hours=5), 230, 0.3)
    add_burst(1, datetime(1969, 12, 31, 23, 55), 20, 0.5)
    add_burst(1, ago(days=365, minutes=2), 8, 0.9)
    for day in range(2, 30):
        add_burst(2, ago(days=day), rng.randint(1, 3), 0.15)
    add_burst(8, ago(minutes=20), 30, 0.7)
    for greenhouse_id, boundary in (
        (3, ago(hours=1)),
        (4, ago(hours=1) - ONE_MICROSECOND),
        (5, ago(hours=6) - ONE_MICROSECOND),
        (6, ago(days=1)),
    ):
        add_burst(greenhouse_id, boundary - timedelta(minutes=11), 20, 0.5)
        events += [
            (sensor_id("bateria", greenhouse_id), boundary),
            (sensor_id("umid_solo", greenhouse_id), NOW + ONE_MICROSECOND),
        ]

    ids = [
        rng.choice([0, 0, 0, -(2**62), 2**40, 2**62]) + i for i in range(len(events))
    ]
    rng.shuffle(ids)
    return [
        {
            "id": reading_id,
            "sensor_id": sensor,
            "timestamp_leitura": ts,
            "valor": rng.choice(
                [
                    30,
                    29.9999,
                    5,
                    -12,
                    100,
                    999999.9999,
                    *[round(rng.uniform(0, 60), 4)] * 12,
                ]
            ),
            "raw_data": rng.choice([None, "null", "{}"]),
            "created_at": rng.choice(
                [None, ts, ts, ago(hours=1), ago(hours=1) + ONE_MICROSECOND, NOW]
            ),
        }
        for reading_id, (sensor, ts) in zip(ids, events)
    ]


_SENSOR_CODES = [
    "umid_solo-1",
    f"\tCO2-2{NBSP}\r\n",
    "LUZ-1",
    "",
    " ",
    "NEW-1",
    " new-2",
    "NEW-3",
    "ghost",
    "GHOST ",
]
_NUMERIC_STRINGS = [
    "12.34565",
    "-12.34565",
    " 7 ",
    "+.5",
    "5.",
    "1E3",
    "999999.99995",
    "1e-30",
]
_NUMERIC_STRINGS += ["12,5", "1d", "nan", "0x1F", ""]
_TIMESTAMP_STRINGS = [
    "2025-06-18T14:00:00",
    "2025-06-18 14:00:00.123456Z",
    "2025-06-18T11:00:00.5-03:00",
    "1970-01-01T00:00:00+05:30",
    "2025-02-30T10:00:00",
    "2025-06-18T24:00:00",
    "2025-06-18T14:00",
    "2025-06-18",
    " 2025-06-18T14:00:00",
    "",
]


def _simulate_redelivery(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _generate_batches(rng: Random) -> list[dict]:
    edge_cases = {
        "codigo_sensor": [*_SENSOR_CODES, None, 104, True],
        "valor": [
            *_NUMERIC_STRINGS,
            None,
            True,
            False,
            "true",
            [1],
            {"v": 1},
            1e6,
            0.00005,
            1e-7,
        ],
        "ts": [*_TIMESTAMP_STRINGS, None, 1750000000, False],
        "raw_data": [
            None,
            {"z": 1, "a": [1.5, None, 'say "é"']},
            "text",
            '{"a":1}',
            7,
            [1, 2],
            {},
        ],
    }

    def make_element() -> object:
        record = {
            "codigo_sensor": sensor_code(rng.choice(CHANNELS)),
            "valor": round(rng.uniform(0, 99), 5),
        }
        if rng.random() < 0.5:
            field = rng.choice(list(edge_cases))
            record[field] = rng.choice(edge_cases[field])
        if rng.random() < 0.03:
            del record[rng.choice(["codigo_sensor", "valor"])]
        return (
            rng.choice([None, 5, [record], json.dumps(record), {}])
            if rng.random() < 0.04
            else record
        )

    valid_body = json.dumps([{"codigo_sensor": sensor_code("luz"), "valor": 1}])
    edge_case_bodies = [
        None,
        "",
        "[]",
        "null",
        "7",
        valid_body[1:-1],
        valid_body[:-2],
        valid_body.replace('"', "'"),
        f"{valid_body} x",
        f"{valid_body}]",
    ]
    edge_case_bodies += [
        f"{valid_body},{valid_body}",
        f"{valid_body[:-1]},]",
        valid_body.replace("1}", "NaN}"),
        json.dumps(valid_body),
        f"\n {valid_body}\r\n",
    ]
    bodies = edge_case_bodies + [
        json.dumps([make_element() for _ in range(rng.randint(1, 4))])
        for _ in range(400)
    ]
    rows = [
        {"batch_id": 3 * i - 9, "received_at": ago(minutes=17 * i), "body": body}
        for i, body in enumerate(bodies)
    ]
    return _simulate_redelivery(rng, rows)


def _generate_text_lines(rng: Random) -> list[dict]:
    lines = [
        {
            "linha_id": rng.choice([-1, 1, 2**60]) + 3 * i,
            "codigo_sensor": rng.choice([*_SENSOR_CODES[:3] * 4, *_SENSOR_CODES, None]),
            "valor": rng.choice(
                [*_NUMERIC_STRINGS, "1.234,5", f",5{NBSP}", "1e999", "-", None]
            ),
            "timestamp_leitura": rng.choice(
                [*_TIMESTAMP_STRINGS[:4] * 3, *_TIMESTAMP_STRINGS, None]
            ),
        }
        for i in range(400)
    ]
    return _simulate_redelivery(rng, lines)


def _generate_samples(rng: Random) -> tuple[list[dict], list[dict]]:
    samples, permits = [], []
    for greenhouse_id in (1, 2, 4, 99):
        cycle_ts = ago(hours=1, minutes=3)
        for _ in range(60):
            cycle_ts += rng.choice(
                [timedelta(seconds=5)] * 4
                + [timedelta(seconds=10), timedelta(seconds=10) + ONE_MICROSECOND]
            )
            base_counts = rng.choice(
                [
                    [620, 621, 2104],
                    [2457, 2621, 2112],
                    [2252, 2253, 2111],
                    [-1, 4096, None],
                ]
            )
            adc_counts = base_counts * 8 + [None, 0, 4095, -37, 2**31 - 1, -(2**31)]
            cycle = {"estufa_id": greenhouse_id, "cycle_ts": cycle_ts}
            for sample_no in rng.sample(range(-1, 11), rng.choice([1, 11, 12, 12])):
                adc = {f"adc_{channel}": rng.choice(adc_counts) for channel in CHANNELS}
                samples.append({**cycle, "sample_no": sample_no, **adc})
            permit_flags = rng.choices([True, True, None, False], k=rng.randint(0, 2))
            permits += [
                {**cycle, "pode_irrigar": can_irrigate} for can_irrigate in permit_flags
            ]
    return _simulate_redelivery(rng, samples), [
        *permits,
        {"estufa_id": 1, "cycle_ts": NOW, "pode_irrigar": False},
    ]


def _generate_predictions(rng: Random, readings: list[dict]) -> list[dict]:
    soil_timestamps = [
        row["timestamp_leitura"]
        for row in readings
        if row["sensor_id"] % 100 == TYPE_IDS["umid_solo"]
    ]
    rows = []
    for prediction_id in range(500):
        version = rng.choice(["a", "a", " a", None, "unknown", "wet", "shy"])
        horizon_hours = rng.choice([0, 1, 24, -2])
        moisture = (
            45
            if version == "wet"
            else rng.choice([10, 29.99, 30, 4.5e1, -3, "12", None, True, [12]])
        )
        features = json.dumps({"umidade_solo": moisture})
        offset = rng.choice(
            [
                -ONE_MICROSECOND,
                timedelta(0),
                timedelta(minutes=30),
                timedelta(minutes=30) + ONE_MICROSECOND,
            ]
        )
        rows.append(
            {
                "id": prediction_id,
                "estufa_id": rng.choice([1, 1, 2, 2, 77]),
                "tipo_predicao": rng.choice(
                    ["irrigacao"] * 8 + ["Irrigacao", "colheita"]
                ),
                "timestamp_predicao": rng.choice(soil_timestamps)
                + offset
                - timedelta(hours=horizon_hours),
                "horizonte_horas": horizon_hours,
                "valor_predito": (
                    "0"
                    if version == "shy"
                    else rng.choice(["0", "1"] * 4 + ["sim", " 1"])
                ),
                "confianca": rng.choice(
                    [None, -1, 0, 30, 50, 70, 74.99, 75, 100, 100.01]
                ),
                "features_utilizadas": rng.choice(
                    [features] * 9 + [None, features[:-1], f"[{features}]"]
                ),
                "modelo_versao": version,
            }
        )
    return rows


def _generate_scoring_requests(rng: Random) -> list[dict]:
    def make_sample() -> dict:
        values = [round(rng.uniform(0, 60), 3)] * 30 + [
            *_NUMERIC_STRINGS,
            None,
            True,
            [1],
        ]
        names = [
            name.upper() if rng.random() < 0.03 else name
            for name in rng.sample(FEATURES, 6)
        ]
        return {name: rng.choice(values) for name in names}

    def make_csv_body() -> str:
        header = rng.sample([*FEATURES, "nota", FEATURES[0]], rng.choice([5, 8, 8]))
        fields = [str(round(rng.uniform(0, 60), 2)) for _ in range(60)] + [
            *_NUMERIC_STRINGS,
            "\t3",
            '"4"',
        ]
        field_counts = (rng.choice([0, 3, 8, 8, 9]) for _ in range(rng.randint(0, 4)))
        lines = [
            ",".join(rng.choices(fields, k=field_count)) for field_count in field_counts
        ]
        return rng.choice(["\n", "\r\n"]).join(
            [*[""] * rng.randint(0, 1), ",".join(header), *lines]
        )

    sample_json = json.dumps(make_sample())
    edge_case_bodies = [
        None,
        "",
        "{}",
        "[]",
        "3",
        f"[{sample_json},3]",
        f"[{sample_json},null]",
        f"{sample_json}}}",
        sample_json[:-3],
    ]
    bodies = [("json", body) for body in edge_case_bodies]
    bodies += [
        ("JSON", sample_json),
        ("json", json.dumps([sample_json])),
        ("csv", None),
        ("csv", ""),
        ("csv", "\n \n"),
    ]
    bodies += [
        (
            "json",
            json.dumps(rng.choice([make_sample(), [make_sample(), make_sample()]])),
        )
        for _ in range(60)
    ]
    bodies += [("csv", make_csv_body()) for _ in range(60)]
    rows = [
        {
            "pedido_id": i,
            "received_at": ago(hours=i),
            "formato": body_format,
            "body": body,
        }
        for i, (body_format, body) in enumerate(bodies)
    ]
    return _simulate_redelivery(rng, rows)


def _generate_staged_rows(rng: Random) -> tuple[list[dict], list[dict]]:
    def maybe_replace(default: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    def make_sensor_code() -> str:
        return f"{rng.choice(['NEW', ' new'])}-{rng.randint(1, 70)}"

    multibyte_char = "\N{SEEDLING}"
    greenhouses = [
        {
            "seq": seq,
            "id": maybe_replace(rng.randint(1, 25), None),
            "nome": maybe_replace(
                f"Name {seq}", None, "", multibyte_char * 200, "x" * 200 + " "
            ),
            "localizacao": maybe_replace(f" Place {seq}", None, "y" * 201),
            "area_m2": maybe_replace(seq, None, 99999999.99, 10**8, -(10**8)),
            "data_instalacao": maybe_replace(ago(days=seq), None),
            "status": maybe_replace("ativa", None, "s" * 21),
        }
        for seq in rng.sample(range(-50, 500), 120)
    ]
    sensors = [
        {
            "seq": seq,
            "id": maybe_replace(rng.randint(1000, 1070), None, 101, 1),
            "estufa_id": maybe_replace(rng.randint(1, 9), None, 20, 999),
            "tipo_codigo": maybe_replace(
                rng.choice(CHANNELS), None, "sonar", f"{' ' * 20}Umid_Solo"
            ),
            "codigo_sesnor": maybe_replace(make_sensor_code(), None, "luz-2", "c" * 51),
            "localizacao_sensor": maybe_replace("bench", None, "z" * 101),
            "data_instalacao": maybe_replace(ago(days=3), None),
            "status": maybe_replace("ativo", None, "s" * 21),
        }
        for seq in rng.sample(range(-50, 900), 220)
    ]
    return greenhouses, sensors


def _generate_crop_ranges(rng: Random) -> list[dict]:
    return [
        {
            "id": range_id,
            "tipo_cultura": rng.choice(["tomate", f"Tomate{NBSP}", "ALFACE", "kale"]),
            "tipo_sensor_id": rng.choice([*TYPE_IDS.values(), 99]),
            "valor_min_ideal": rng.choice([10, 25, 29, 45]),
            "valor_max_ideal": rng.choice([30, 40]),
            "valor_min_critico": rng.choice([None, 5, 27]),
            "valor_max_critico": rng.choice([None, 35, 60]),
            "periodo": rng.choice(["dia", " Noite", "ambos", None, "", "tarde"]),
            "estacao": rng.choice(["todas", "INVERNO", "verão", None, " ", "seca"]),
        }
        for range_id in rng.sample(range(500), 70)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = _generate_registry(rng)
    tables["leituras"] = _generate_readings(rng, tables["sensores"])
    tables["lotes"] = _generate_batches(rng)
    tables["leituras_texto"] = _generate_text_lines(rng)
    tables["amostras_adc"], tables["permissoes"] = _generate_samples(rng)
    tables["predicoes_ml"] = _generate_predictions(rng, tables["leituras"])
    tables["pedidos_predicao"] = _generate_scoring_requests(rng)
    tables["estufas_carga"], tables["sensores_carga"] = _generate_staged_rows(rng)
    tables["parametros_culturas"] = _generate_crop_ranges(rng)
    return tables
