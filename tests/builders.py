"""Builders for small Parquet test tables. All data is synthetic."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coldframe.domain import CHANNELS
from coldframe.queries.common import AS_OF
from coldframe.sources import catalog
from coldframe.sources.catalog import TableSpec

NOW = AS_OF.replace(tzinfo=None)
TYPE_IDS = {
    code: type_id for type_id, code in enumerate((*CHANNELS, "bateria"), start=1)
}

_SPECS = {
    spec.name: spec for spec in vars(catalog).values() if isinstance(spec, TableSpec)
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def write_file(path: Path, spec: TableSpec, rows: Iterable[dict]) -> str:
    """Write the rows to a Parquet file, filling missing columns with nulls."""
    rows, columns = list(rows), {}
    for field in spec.fields:
        values = [row.get(field.name) for row in rows]
        if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", field.type):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[field.name] = pa.array(
                values, pa.decimal128(*map(int, decimal_match.groups()))
            )
        else:
            columns[field.name] = pa.array(values, _ARROW_TYPES[field.type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", _SPECS[name], rows)
    return str(data_dir)


def sensor_id(channel: str, greenhouse_id: int = 1) -> int:
    return 100 * greenhouse_id + TYPE_IDS[channel]


def sensor_code(channel: str, greenhouse_id: int = 1) -> str:
    return f"{channel.upper()}-{greenhouse_id}"


def make_registry(greenhouse_ids: Iterable[int] = (1, 2)) -> dict[str, list[dict]]:
    """Build dimension tables for tomato greenhouses, each with one sensor per channel and a battery sensor."""
    install_fields = {"data_instalacao": ago(days=400)}
    return {
        "estufas": [
            {
                "id": greenhouse_id,
                "nome": f"House {greenhouse_id}",
                "localizacao": "Field",
                "tipo_cultura": "tomate",
                **install_fields,
            }
            for greenhouse_id in greenhouse_ids
        ],
        "tipos_sensores": [
            {
                "id": type_id,
                "codigo": code,
                "nome": code,
                "unidade_medida": "u",
                "valor_min": 0,
                "valor_max": 2000,
            }
            for code, type_id in TYPE_IDS.items()
        ],
        "sensores": [
            {
                "id": sensor_id(code, greenhouse_id),
                "estufa_id": greenhouse_id,
                "tipo_sensor_id": TYPE_IDS[code],
                "codigo_sensor": sensor_code(code, greenhouse_id),
                **install_fields,
            }
            for greenhouse_id in greenhouse_ids
            for code in TYPE_IDS
        ],
    }


def readings(*measurements: tuple, first_id: int = 1) -> list[dict]:
    """Build reading rows with sequential ids from (channel, timestamp, value[, greenhouse_id]) tuples."""
    return [
        {
            "id": reading_id,
            "sensor_id": sensor_id(channel, *greenhouse),
            "timestamp_leitura": timestamp,
            "valor": value,
        }
        for reading_id, (channel, timestamp, value, *greenhouse) in enumerate(
            measurements, start=first_id
        )
    ]


def write_store(data_dir: Path, *measurements: tuple, **tables: Iterable[dict]) -> str:
    return write_tables(
        data_dir, **{**make_registry(), "leituras": readings(*measurements), **tables}
    )


def element(channel: str = "umid_solo", **fields: object) -> dict:
    return {"codigo_sensor": sensor_code(channel), "valor": 12.5, **fields}


def make_batch(batch_id: int, body: object, received_at: datetime = NOW) -> dict:
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"batch_id": batch_id, "received_at": received_at, "body": payload}


def make_cycle(
    cycle_ts: datetime, greenhouse_id: int = 1, **counts: int | None
) -> list[dict]:
    """Build the ten samples of a healthy cycle (moist soil, closed vent). ``counts`` overrides the ADC defaults."""
    counts = {
        "temp_ar": 1000,
        "umid_ar": 2000,
        "temp_solo": 300,
        "umid_solo": 3000,
        "luz": 1585,
        "co2": 310,
        **counts,
    }
    adc = {f"adc_{channel}": count for channel, count in counts.items()}
    return [
        {"estufa_id": greenhouse_id, "cycle_ts": cycle_ts, "sample_no": i, **adc}
        for i in range(10)
    ]
