"""Test data for five synthetic operators and their filings, small enough to verify every result by hand."""

from datetime import datetime

_REGISTRY_COLUMNS = (
    "registro_operadora",
    "cnpj",
    "razao_social",
    "modalidade",
    "uf",
    "data_registro_ans",
)
_REGISTRY_TEXT = """
000101;00000001000136;ALFA ANTIGA;Medicina de Grupo;RJ;2001-01-10
000102;00000001000136;ALFA SAUDE;Medicina de Grupo;SP;2015-06-01
000200;00.000.002/0001-80;BETA ODONTO;Odontologia de Grupo;SP;2010-03-05
000300;00000003000125;GAMA DATADA;Autogestão;MG;2012-01-01
000301;00000003000125;GAMA SEM DATA;Autogestão;BA;
000400;00000004000199;DELTA DV ERRADO;Filantropia;RS;2005-05-05
000500;00000005000114;EPSILON SEM UF;Autogestão;;2008-08-08
"""

_LEDGER_COLUMNS = ("file_path", "reg_ans", "descricao", "vl_saldo_final")
_LEDGER_TEXT = """
4T2024.csv;000101;Despesas com Eventos;9999,00
1T2025.csv;000101;Despesas com Eventos;1.000,00
1T2025.csv;000101;DESPESA DE SINISTRO;-200,00
1T2025.csv;000101;Despesas administrativas;777,00
1T2025.csv;000200;Despesas com Eventos;100,00
1T2025.csv;000400;Despesas com Eventos;900,00
2T2025.csv;000101;Despesas com Eventos;1000,00
2T2025.csv;000200;Despesas com Eventos;abc
2T2025.csv;000300;Despesas com Eventos Médicos;50,00
3T2025.csv;000101;Sinistros - despesa;1.200,00
3T2025.csv;000200;Despesas com Eventos;300,00
3T2025.csv;000300;Eventos conhecidos;60,00
3T2025.csv;000400;Despesas com Eventos;810,00
3T2025.csv;000500;Despesas com Eventos;40,00
3T2025.csv;000999;Despesas com Eventos;-5,00
"""

REGISTRY_CSV = ";".join(_REGISTRY_COLUMNS) + _REGISTRY_TEXT
REGISTRY = [
    dict(zip(_REGISTRY_COLUMNS, line.split(";")), row_seq=index)
    for index, line in enumerate(_REGISTRY_TEXT.strip().splitlines())
]
LEDGER = [
    dict(zip(_LEDGER_COLUMNS, line.split(";")), landed_at=datetime(2025, 12, 1))
    for line in _LEDGER_TEXT.strip().splitlines()
]

AGGREGATED_CSV = [
    "ALFA SAUDE,SP,3000.00000,1000.00000,163.29932",
    "BETA ODONTO,SP,400.00000,200.00000,100.00000",
    "GAMA SEM DATA,BA,50.00000,50.00000,0.00000",
]
