"""The stock-fundamentals dataset: names and rules taken from the quote site.

Everything specific to that site lives here; the operators take these values
as parameters so another dataset can bring its own preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SOURCE = "quotesrc"
DATASET = "stock"
KEY = "papel"
VERSION = "process_date"
TOPIC = "stock"
DEAD_LETTER_TOPIC = "stockFallback"

# Template field names of one scraped record, in the site's order. The 21
# percentage fields appear without their "_perc" suffix; process_date is the
# scrape time.
TEMPLATE_FIELDS = (
    "papel",
    "empresa",
    "process_date",
    "ult_balanco_processado",
    "tipo",
    "setor",
    "subsetor",
    "data_ult_cot",
    "cotacao",
    "min_52_sem",
    "max_52_sem",
    "nro_acoes",
    "vol_med_2m",
    "valor_de_mercado",
    "valor_da_firma",
    "oscilacoes_dia",
    "oscilacoes_mes",
    "oscilacoes_30_dias",
    "oscilacoes_12_meses",
    "oscilacoes_2020",
    "oscilacoes_2019",
    "oscilacoes_2018",
    "oscilacoes_2017",
    "oscilacoes_2016",
    "oscilacoes_2015",
    "oscilacoes_2014",
    "oscilacoes_2013",
    "oscilacoes_2012",
    "indicadores_fundamentalistas_cres_rec_5a",
    "indicadores_fundamentalistas_ebit_ativo",
    "indicadores_fundamentalistas_ev_ebit",
    "indicadores_fundamentalistas_ev_ebitda",
    "indicadores_fundamentalistas_div_br_patrim",
    "indicadores_fundamentalistas_div_yield",
    "indicadores_fundamentalistas_giro_ativos",
    "indicadores_fundamentalistas_liquidez_corr",
    "indicadores_fundamentalistas_lpa",
    "indicadores_fundamentalistas_marg_bruta",
    "indicadores_fundamentalistas_marg_ebit",
    "indicadores_fundamentalistas_marg_liquida",
    "indicadores_fundamentalistas_pativos",
    "indicadores_fundamentalistas_pativ_circ_liq",
    "indicadores_fundamentalistas_pcap_giro",
    "indicadores_fundamentalistas_pebit",
    "indicadores_fundamentalistas_pl",
    "indicadores_fundamentalistas_psr",
    "indicadores_fundamentalistas_pvp",
    "indicadores_fundamentalistas_roe",
    "indicadores_fundamentalistas_roic",
    "indicadores_fundamentalistas_vpa",
    "balanco_patrimonial_ativo",
    "balanco_patrimonial_ativo_circulante",
    "balanco_patrimonial_cart_de_credito",
    "balanco_patrimonial_depositos",
    "balanco_patrimonial_disponibilidades",
    "balanco_patrimonial_div_bruta",
    "balanco_patrimonial_div_liquida",
    "balanco_patrimonial_patrim_liq",
    "ebit_ultimos_12_meses",
    "lucro_liquido_ultimos_12_meses",
    "rec_servicos_ultimos_12_meses",
    "receita_liquida_ultimos_12_meses",
    "result_int_financ_ultimos_12_meses",
    "ebit_ultimos_3_meses",
    "lucro_liquido_ultimos_3_meses",
    "rec_servicos_ultimos_3_meses",
    "receita_liquida_ultimos_3_meses",
    "result_int_financ_ultimos_3_meses",
)

# Fields renamed with a "_perc" suffix once typed: eight ratios and the
# thirteen price changes (the years 2012 to 2020 by default).
PERCENT_RATIOS = (
    "indicadores_fundamentalistas_cres_rec_5a",
    "indicadores_fundamentalistas_div_yield",
    "indicadores_fundamentalistas_ebit_ativo",
    "indicadores_fundamentalistas_marg_bruta",
    "indicadores_fundamentalistas_marg_ebit",
    "indicadores_fundamentalistas_marg_liquida",
    "indicadores_fundamentalistas_roe",
    "indicadores_fundamentalistas_roic",
)
PERCENT_CHANGES = ("oscilacoes_12_meses",)
PERCENT_CHANGES_AFTER_YEARS = ("oscilacoes_30_dias", "oscilacoes_dia", "oscilacoes_mes")
PERCENT_YEARS = range(2012, 2021)


def percent_fields(years=PERCENT_YEARS) -> tuple[str, ...]:
    """The fields that get the "_perc" suffix, for a range of change years."""
    return (
        PERCENT_RATIOS
        + PERCENT_CHANGES
        + tuple(f"oscilacoes_{y}" for y in years)
        + PERCENT_CHANGES_AFTER_YEARS
    )


# Name prefixes that choose how a text value is typed.
INTEGER_PREFIXES = (
    "nro_acoes",
    "vol_med_2m",
    "valor",
    "result_int",
    "rec_servicos",
    "ebit_ultimos",
    "receita_liquida",
    "lucro_liquido",
    "balanco_patrimonial",
)
DECIMAL_PREFIXES = (
    "cotacao",
    "min_52_sem",
    "max_52_sem",
    "indicadores_fundamentalistas",
    "oscilacoes",
)
DATE_FIELDS = ("ult_balanco_processado", "data_ult_cot")
TEXT_FIELDS = ("papel", "empresa", "setor", "subsetor", "tipo")

# Record keys produced by blank labels in tables 0 to 2; they are dropped.
BLANK_LABEL_KEYS = ("", "oscilacoes_", "indicadores_fundamentalistas_")

# CSS class token that marks a data table on a quote page.
DATA_TABLE_CLASS = "w728"

# Columns shown by the compact reports over typed quotes.
REPORT_COLUMNS = (
    "papel",
    "process_date",
    "empresa",
    "setor",
    "cotacao",
    "nro_acoes",
    "data_ult_cot",
    "indicadores_fundamentalistas_div_yield_perc",
)


@dataclass(frozen=True)
class TableLayout:
    """How one data table of a page pairs labels with values.

    ``first_row`` skips header rows. Labels in cell 0 get ``prefix_first`` and
    ``suffix_first``; labels in other cells get ``prefix_other`` and
    ``suffix_other``. Affixes are added to the raw label text.
    """

    tbl: int
    first_row: int = 0
    prefix_first: str = ""
    prefix_other: str = ""
    suffix_first: str = ""
    suffix_other: str = ""


# The five tables of a quote page, by position.
HEADERLESS = (TableLayout(0), TableLayout(1))
COLUMN_PREFIX = TableLayout(2, 1, prefix_first="oscilacoes_", prefix_other="indicadores_fundamentalistas_")
FIXED_PREFIX = TableLayout(3, 1, prefix_first="balanco_patrimonial_", prefix_other="balanco_patrimonial_")
PERIOD_SUFFIX = TableLayout(4, 2, suffix_first="_ultimos_12_meses", suffix_other="_ultimos_3_meses")
PAGE_LAYOUTS = HEADERLESS + (COLUMN_PREFIX, FIXED_PREFIX, PERIOD_SUFFIX)


@dataclass(frozen=True)
class TypingRules:
    """Which text fields are typed as dates, integers, decimals and percents."""

    date_fields: tuple[str, ...] = DATE_FIELDS
    integer_prefixes: tuple[str, ...] = INTEGER_PREFIXES
    decimal_prefixes: tuple[str, ...] = DECIMAL_PREFIXES
    percent_fields: tuple[str, ...] = field(default_factory=percent_fields)
    text_fields: tuple[str, ...] = TEXT_FIELDS


STOCK_RULES = TypingRules()
