"""Schemas, defaults and constraints for the ten store tables and the raw inputs."""

from __future__ import annotations

from dataclasses import dataclass

from coldframe.domain import CHANNELS, READING_INTERVAL_SECONDS


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``parent`` is the table whose ``id`` it references; ``alias`` an alternate name."""

    name: str
    type: str
    required: bool = False
    length: int | None = None
    default: object = None
    unique: bool = False
    parent: str | None = None
    alias: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout. Result tables that are always fully overwritten may omit ``fields``.

    ``extras`` are columns that jobs add on write, such as lineage metadata. ``key`` is the upsert key. ``day_of`` is
    the timestamp column whose UTC date determines a row's daily partition.
    """

    name: str
    fields: tuple[Field, ...] = ()
    extras: tuple[Field, ...] = ()
    key: tuple[str, ...] = ()
    day_of: str | None = None
    format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{field.name}` {field.type}" for field in self.fields + self.extras
        )


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


def fields(**column_types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from ``name="type"`` pairs."""
    return tuple(Field(name, data_type) for name, data_type in column_types.items())


_ID = Field("id", "bigint", required=True, unique=True)

GREENHOUSES = TableSpec(
    "estufas",
    (
        _ID,
        Field("nome", "string", required=True, length=200),
        Field("localizacao", "string", required=True, length=200),
        Field("latitude", "decimal(10,8)"),
        Field("longitude", "decimal(11,8)"),
        Field("area_m2", "decimal(10,2)"),
        Field("tipo_cultura", "string", length=50),
        Field("data_instalacao", "timestamp", required=True),
        Field("status", "string", length=20, default="ativa"),
        Field("observacoes", "string"),
        Field("created_at", "timestamp"),
        Field("updated_at", "timestamp"),
    ),
)

SENSOR_TYPES = TableSpec(
    "tipos_sensores",
    (
        _ID,
        Field("codigo", "string", required=True, length=20, unique=True),
        Field("nome", "string", required=True, length=50),
        Field("unidade_medida", "string", required=True, length=20),
        Field("valor_min", "decimal(10,2)"),
        Field("valor_max", "decimal(10,2)"),
        Field("precisao", "decimal(5,2)"),
        Field("descricao", "string"),
    ),
)

SETTINGS = TableSpec(
    "configuracoes_sistema",
    (
        _ID,
        Field("chave", "string", required=True, length=50, unique=True),
        Field("valor", "string", required=True),
        Field("tipo_data", "string", length=20, default="string"),
        Field("descricao", "string"),
        Field("categoria", "string", length=50),
        Field("editavel", "string", length=1, default="Y"),
        Field("updated_at", "timestamp"),
    ),
)

SENSORS = TableSpec(
    "sensores",
    (
        _ID,
        Field("estufa_id", "bigint", required=True, parent="estufas"),
        Field("tipo_sensor_id", "bigint", required=True, parent="tipos_sensores"),
        Field(
            "codigo_sensor",
            "string",
            required=True,
            length=50,
            unique=True,
            alias="codigo_sesnor",
        ),
        Field("pino_gpio", "int"),
        Field("localizacao_sensor", "string", length=100),
        Field("data_instalacao", "timestamp", required=True),
        Field("data_ultima_calibracao", "timestamp"),
        Field("intervalo_leitura_segundos", "int", default=READING_INTERVAL_SECONDS),
        Field("status", "string", length=20, default="ativo"),
        Field("parametros_calibracao", "string"),
    ),
)

READINGS = TableSpec(
    "leituras",
    (
        _ID,
        Field("sensor_id", "bigint", required=True, parent="sensores"),
        Field("valor", "decimal(10,4)", required=True),
        Field("timestamp_leitura", "timestamp", required=True),
        Field("qualidade_sinal", "int"),
        Field("status_leitura", "string", length=20, default="normal"),
        Field("raw_data", "string"),
        Field("created_at", "timestamp"),
    ),
    extras=fields(batch_id="bigint", pos="int", export="string", linha_id="bigint"),
    day_of="timestamp_leitura",
)

ALERTS = TableSpec(
    "alertas",
    (
        _ID,
        Field("leitura_id", "bigint", required=True, parent="leituras"),
        Field("tipo_alerta", "string", required=True, length=50),
        Field("severidade", "string", required=True, length=20),
        Field("valor_lido", "decimal(10,4)", required=True),
        Field("valor_esperado_min", "decimal(10,4)"),
        Field("valor_esperado_max", "decimal(10,4)"),
        Field("mensagem", "string"),
        Field("timestamp_alerta", "timestamp", required=True),
        Field("timestamp_resolucao", "timestamp"),
        Field("resolvido", "string", length=1, default="N"),
        Field("acao_tomada", "string"),
        Field("usuario_responsavel", "string", length=100),
    ),
    extras=fields(sensor_id="bigint", side="string", n_suppressed="bigint"),
)

CONTROL_ACTIONS = TableSpec(
    "acoes_controle",
    (
        _ID,
        Field("estufa_id", "bigint", required=True, parent="estufas"),
        Field("alerta_id", "bigint", required=True, parent="alertas"),
        Field("tipo_acao", "string", required=True, length=50),
        Field("comando_enviado", "string", required=True, length=200),
        Field("parametros_comando", "string"),
        Field("timestamp_execucao", "timestamp", required=True),
        Field("duracao_segundos", "int"),
        Field("status_execucao", "string", required=True, length=20),
        Field("resultado", "string"),
    ),
)

MAINTENANCE = TableSpec(
    "manutencoes",
    (
        _ID,
        Field("sensor_id", "bigint", required=True, parent="sensores"),
        Field("tipo_manutencao", "string", required=True, length=50),
        Field("data_manutencao", "timestamp", required=True),
        Field("hora_inicio", "string", length=8),
        Field("hora_fim", "string", length=8),
        Field("descricao", "string", required=True),
        Field("pecas_substituidas", "string"),
        Field("custo", "decimal(10,2)"),
        Field("tecnico_responsavel", "string", required=True, length=100),
        Field("status", "string", length=20, default="agendada"),
        Field("observacoes", "string"),
    ),
)

CROP_RANGES = TableSpec(
    "parametros_culturas",
    (
        _ID,
        Field("tipo_cultura", "string", required=True, length=50),
        Field("tipo_sensor_id", "bigint", required=True, parent="tipos_sensores"),
        Field("valor_min_ideal", "decimal(10,2)", required=True),
        Field("valor_max_ideal", "decimal(10,2)", required=True),
        Field("valor_min_critico", "decimal(10,2)"),
        Field("valor_max_critico", "decimal(10,2)"),
        Field("periodo", "string", length=20, default="ambos"),
        Field("estacao", "string", length=20, default="todas"),
    ),
)

PREDICTIONS = TableSpec(
    "predicoes_ml",
    (
        _ID,
        Field("estufa_id", "bigint", required=True, parent="estufas"),
        Field("tipo_predicao", "string", required=True, length=50),
        Field("timestamp_predicao", "timestamp", required=True),
        Field("horizonte_horas", "int", required=True),
        Field("valor_predito", "string", required=True, length=100),
        Field("confianca", "decimal(5,2)"),
        Field("features_utilizadas", "string"),
        Field("modelo_versao", "string", length=20),
        Field("acuracia_modelo", "decimal(5,2)"),
    ),
    extras=fields(umidade_solo="double", proba_irrigar="double", regra="int"),
)

STORE_TABLES = {
    spec.name: spec
    for spec in (
        GREENHOUSES,
        SENSOR_TYPES,
        SETTINGS,
        SENSORS,
        READINGS,
        ALERTS,
        CONTROL_ACTIONS,
        MAINTENANCE,
        CROP_RANGES,
        PREDICTIONS,
    )
}

FOREIGN_KEYS = tuple(
    ForeignKey(spec.name, field.name, field.parent)
    for spec in STORE_TABLES.values()
    for field in spec.fields
    if field.parent
)

# Optional: maps sensor types to channels, for stores whose type codes differ from the channel names.
CHANNEL_MAP = TableSpec("channel_map", fields(codigo="string", channel="string"))
# Optional: per-sensor channel overrides, matched by sensor id or code. These take precedence over the type mapping.
SENSOR_CHANNELS = TableSpec(
    "sensor_channels",
    fields(sensor_id="bigint", codigo_sensor="string", channel="string"),
)

# Raw inputs. Delivery is at-least-once, so they may contain duplicates.
BATCHES = TableSpec(
    "lotes", fields(batch_id="bigint", received_at="timestamp", body="string")
)
SAMPLES = TableSpec(
    "amostras_adc",
    fields(
        estufa_id="bigint",
        cycle_ts="timestamp",
        sample_no="int",
        **{f"adc_{name}": "int" for name in CHANNELS},
    ),
)
PERMITS = TableSpec(
    "permissoes",
    fields(estufa_id="bigint", cycle_ts="timestamp", pode_irrigar="boolean"),
)
SCORING_REQUESTS = TableSpec(
    "pedidos_predicao",
    fields(
        pedido_id="bigint", received_at="timestamp", formato="string", body="string"
    ),
)
TEXT_READINGS = TableSpec(
    "leituras_texto",
    fields(
        linha_id="bigint",
        codigo_sensor="string",
        valor="string",
        timestamp_leitura="string",
    ),
)

# Staging tables for load scripts, applied in ``seq`` order.
STAGED_GREENHOUSES = TableSpec(
    "estufas_carga",
    fields(
        seq="bigint",
        id="bigint",
        nome="string",
        localizacao="string",
        area_m2="decimal(18,2)",
        data_instalacao="timestamp",
        status="string",
        created_at="timestamp",
    ),
)
STAGED_SENSORS = TableSpec(
    "sensores_carga",
    fields(
        seq="bigint",
        id="bigint",
        estufa_id="bigint",
        tipo_codigo="string",
        codigo_sesnor="string",
        pino_gpio="int",
        localizacao_sensor="string",
        data_instalacao="timestamp",
        status="string",
    ),
)
