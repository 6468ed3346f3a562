"""Values the cleaning functions share (SQL text and Column forms alike)."""

# Whole values the electoral publisher uses for "no value"; after trimming, a
# cell equal to one of these (or empty) is null.
NULL_MARKERS = ["#NULO#", "#NULO", "#NE#", "#NE", "-1", "N/A", ""]

# White space of any kind, as Unicode defines it.
WHITE_SPACE = "".join(map(chr, [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Latin letters with diacritics and their base letters, upper and lower case,
# used to strip accents (PySpark has no Unicode normalisation function).
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy"

# Data sources of the catalogue: name, address, kind, and whether a source states
# facts or stands in for them.
DATA_SOURCES = [
    ("TSE — Portal de Dados Abertos", "https://dadosabertos.tse.jus.br/", "BULK_CSV", "ground_truth"),
    ("TSE — DivulgaCandContas", "https://divulgacandcontas.tse.jus.br/", "API_REST", "ground_truth"),
    ("TSE — Estatísticas do Eleitorado", "https://sig.tse.jus.br/ords/dwapr/r/seai/sig-eleitor-eleitorado-mensal/home", "PAINEL", "ground_truth"),
    ("IBGE — Malhas Territoriais", "https://www.ibge.gov.br/geociencias/organizacao-do-territorio/malhas-territoriais.html", "BULK_SHP", "ground_truth"),
    ("IBGE — Malha de Setores Censitários", "https://www.ibge.gov.br/geociencias/organizacao-do-territorio/malhas-territoriais/26565-malhas-de-setores-censitarios-divisoes-intramunicipais.html", "BULK_SHP", "ground_truth"),
    ("IBGE — SIDRA / Censo 2022", "http://api.sidra.ibge.gov.br", "API_REST", "ground_truth"),
    ("CadÚnico / CECAD", "https://cecad.cidadania.gov.br/", "PAINEL", "proxy"),
    ("ANEEL — Dados Abertos", "https://dadosabertos.aneel.gov.br/", "API_REST", "proxy"),
]
