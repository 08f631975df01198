"""Declarative description of the constellation: stars, their dimensions,
attributes and hierarchies.  OLAP requests name attributes; the model says
which dimension supplies each one, so a query joins only what it needs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DimensionRef:
    """A dimension as seen from a fact: its table, the shared key and the
    attributes it can supply."""

    table: str
    key: str
    attributes: tuple[str, ...]


@dataclass(frozen=True)
class Star:
    """A fact table with its dimensions and numeric measures."""

    fact: str
    dimensions: tuple[DimensionRef, ...]
    measures: tuple[str, ...]

    def dimension_for(self, attribute: str) -> DimensionRef | None:
        """The dimension that supplies ``attribute``, or None for a fact column."""
        for d in self.dimensions:
            if attribute in d.attributes:
                return d
        return None


@dataclass(frozen=True)
class Hierarchy:
    """Levels from the coarsest to the finest."""

    name: str
    levels: tuple[str, ...]

    def prefixes(self) -> list[list[str]]:
        """Every drill-down path: [l1], [l1, l2], ... (coarse to fine)."""
        return [list(self.levels[: i + 1]) for i in range(len(self.levels))]


DATE_ATTRIBUTES = (
    "date_time_iso", "dia", "mes", "ano", "semestre", "trimestre", "dia_semana",
    "dia_ano", "is_weekend", "semana_ano", "estacao",
)
PLACE_ATTRIBUTES = ("regiao_uf", "sigla_uf", "nome_uf", "nome_municipio", "id_municipio")

FIRE_STAR = Star(
    fact="fct_queimada",
    dimensions=(
        DimensionRef("dim_data", "id_data", DATE_ATTRIBUTES),
        DimensionRef(
            "dim_local_queimada", "id_local",
            PLACE_ATTRIBUTES + ("id_local_clima", "latitude", "longitude", "bioma"),
        ),
        DimensionRef("dim_horario_queimada", "id_horario", ("id_horario_clima", "hora", "minuto")),
    ),
    measures=("precipitacao", "risco_fogo", "potencia_radiativa_fogo", "dias_sem_chuva"),
)

WEATHER_STAR = Star(
    fact="fct_clima",
    dimensions=(
        DimensionRef("dim_data", "id_data", DATE_ATTRIBUTES),
        DimensionRef("dim_local_clima", "id_local", PLACE_ATTRIBUTES),
        DimensionRef("dim_horario_clima", "id_horario", ("hora",)),
    ),
    measures=(
        "temperatura", "umidade_relativa", "vento_velocidade", "vento_direcao", "co_ppb",
        "no2_ppb", "o3_ppb", "pm25_ugm3", "so2_ugm3", "precipitacao_dia",
    ),
)

STARS = {"fire": FIRE_STAR, "weather": WEATHER_STAR}

TIME = Hierarchy("time", ("ano", "semestre", "trimestre", "mes", "dia"))
SPACE = Hierarchy("space", ("regiao_uf", "sigla_uf", "id_municipio"))
CLOCK = Hierarchy("clock", ("hora", "minuto"))
