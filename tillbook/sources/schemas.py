"""Declared schemas of the source tables and specs of the warehouse tables.

Parquet keeps no constraints, so each warehouse table carries its own spec:
column types, which columns are required, which text columns have a length
bound, its surrogate key, its natural id and its foreign keys.  The checks in
``tillbook.operators.checks`` enforce the spec before any row is appended.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(18, 4)
BIG = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
DATE = T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "categoria": _schema(("id", BIG), ("descricao", TEXT)),
    "forma_pagamento": _schema(("id", BIG), ("descricao", TEXT)),
    "situacao_titulo": _schema(("id", BIG), ("descricao", TEXT)),
    "pessoa_fisica": _schema(("id", BIG), ("nome", TEXT)),
    "pessoa_juridica": _schema(("id", BIG), ("razao_social", TEXT)),
    "produto": _schema(
        ("id", BIG), ("id_categoria", BIG), ("id_fornecedor", BIG), ("nome", TEXT),
        ("valor_venda", MONEY), ("valor_custo", MONEY)),
    "nota_fiscal": _schema(
        ("id", BIG), ("numero_nf", TEXT), ("valor", MONEY), ("data_venda", DATE),
        ("id_cliente", BIG), ("id_vendedor", BIG), ("id_forma_pagto", BIG)),
    "item_nota_fiscal": _schema(
        ("id", BIG), ("id_nota_fiscal", BIG), ("id_produto", BIG),
        ("quantidade", QUANTITY), ("valor_unitario", QUANTITY),
        ("valor_venda_real", MONEY)),
    "parcela": _schema(
        ("id", BIG), ("id_nota_fiscal", BIG), ("numero", INT), ("valor", MONEY),
        ("vencimento", DATE)),
    "conta_receber": _schema(
        ("id", BIG), ("id_parcela", BIG), ("valor_original", MONEY),
        ("valor_atual", MONEY), ("data_recebimento", DATE), ("vencimento", DATE),
        ("id_forma_pagamento", BIG), ("id_situacao", BIG)),
    "conta_pagar": _schema(
        ("id", BIG), ("documento", TEXT), ("emissao", DATE), ("vencimento", DATE),
        ("data_pagamento", DATE), ("valor_original", MONEY), ("valor_atual", MONEY),
        ("id_forma_pagamento", BIG), ("id_situacao", BIG), ("descricao", TEXT)),
    "transacoes_financeiras": _schema(
        ("id_transacao", BIG), ("valor", MONEY),
        ("data_transacao", T.TimestampNTZType()), ("id_cliente", BIG),
        ("categoria_transacao", TEXT), ("meio_pagamento", TEXT)),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# The id column of each source table (first column).
SOURCE_ID = {t: s.fields[0].name for t, s in SOURCE_SCHEMAS.items()}


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """Columns, constraints and keys of one warehouse table."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...]
    key: str
    natural_id: str
    max_lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return _schema(*self.columns)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


def _fk(column: str, parent: str, parent_column: str | None = None) -> ForeignKey:
    return ForeignKey(column, parent, parent_column or column)


def _date_fk(column: str) -> ForeignKey:
    return ForeignKey(column, "DimTempo", "DateKey")


WAREHOUSE: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    WAREHOUSE[spec.name] = spec


_add(TableSpec(
    "DimCategoria",
    (("CategoriaKey", BIG), ("CategoriaID", BIG), ("Descricao", TEXT)),
    required=("CategoriaKey", "CategoriaID", "Descricao"),
    key="CategoriaKey", natural_id="CategoriaID", max_lengths={"Descricao": 100}))
_add(TableSpec(
    "DimFormaPagamento",
    (("FormaPagamentoKey", BIG), ("FormaPagamentoID", BIG), ("Descricao", TEXT)),
    required=("FormaPagamentoKey", "FormaPagamentoID", "Descricao"),
    key="FormaPagamentoKey", natural_id="FormaPagamentoID",
    max_lengths={"Descricao": 100}))
_add(TableSpec(
    "DimSituacaoTitulo",
    (("SituacaoTituloKey", BIG), ("SituacaoTituloID", BIG), ("Descricao", TEXT)),
    required=("SituacaoTituloKey", "SituacaoTituloID", "Descricao"),
    key="SituacaoTituloKey", natural_id="SituacaoTituloID",
    max_lengths={"Descricao": 100}))
_add(TableSpec(
    "DimCliente",
    (("ClienteKey", BIG), ("ClienteID", BIG), ("Nome", TEXT), ("Tipo_Pessoa", TEXT)),
    required=("ClienteKey", "ClienteID", "Nome"),
    key="ClienteKey", natural_id="ClienteID",
    max_lengths={"Nome": 200, "Tipo_Pessoa": 50}))
_add(TableSpec(
    "DimVendedor",
    (("VendedorKey", BIG), ("VendedorID", BIG), ("Nome", TEXT)),
    required=("VendedorKey", "VendedorID", "Nome"),
    key="VendedorKey", natural_id="VendedorID", max_lengths={"Nome": 200}))
_add(TableSpec(
    "DimFornecedor",
    (("FornecedorKey", BIG), ("FornecedorID", BIG), ("Nome", TEXT)),
    required=("FornecedorKey", "FornecedorID", "Nome"),
    key="FornecedorKey", natural_id="FornecedorID", max_lengths={"Nome": 200}))
_add(TableSpec(
    "DimProduto",
    (("ProdutoKey", BIG), ("ProdutoID", BIG), ("Nome", TEXT), ("CategoriaKey", BIG),
     ("FornecedorKey", BIG), ("ValorCusto", MONEY), ("ValorVenda", MONEY)),
    required=("ProdutoKey", "ProdutoID", "Nome"),
    key="ProdutoKey", natural_id="ProdutoID", max_lengths={"Nome": 200},
    foreign_keys=(_fk("CategoriaKey", "DimCategoria"),
                  _fk("FornecedorKey", "DimFornecedor"))))
_add(TableSpec(
    "DimNotaFiscal",
    (("NotaFiscalKey", BIG), ("NotaFiscalID", BIG), ("NumeroNF", TEXT),
     ("ValorTotal", MONEY), ("DateKey", INT)),
    required=("NotaFiscalKey", "NotaFiscalID", "NumeroNF"),
    key="NotaFiscalKey", natural_id="NotaFiscalID", max_lengths={"NumeroNF": 50}))
_add(TableSpec(
    "DimParcela",
    (("ParcelaKey", BIG), ("ParcelaID", BIG), ("NotaFiscalID", BIG),
     ("NumeroParcela", INT), ("ValorParcela", MONEY), ("Vencimento", DATE),
     ("DateKey", INT)),
    required=("ParcelaKey", "ParcelaID", "NotaFiscalID", "NumeroParcela",
              "ValorParcela", "Vencimento"),
    key="ParcelaKey", natural_id="ParcelaID"))
_add(TableSpec(
    "DimTempo",
    (("DateKey", INT), ("Data", DATE), ("Dia", INT), ("Mes", INT), ("Ano", INT),
     ("NomeMes", TEXT), ("NomeDiaSemana", TEXT), ("Trimestre", INT),
     ("SeFimSemana", T.BooleanType())),
    required=("DateKey", "Data", "Dia", "Mes", "Ano", "NomeMes", "NomeDiaSemana",
              "Trimestre", "SeFimSemana"),
    key="DateKey", natural_id="Data",
    max_lengths={"NomeMes": 20, "NomeDiaSemana": 20}))
_add(TableSpec(
    "FatoVendas",
    (("VendasKey", BIG), ("ItemID", BIG), ("DateKey", INT), ("ProdutoKey", BIG),
     ("ClienteKey", BIG), ("VendedorKey", BIG), ("FormaPagamentoKey", BIG),
     ("NotaFiscalKey", BIG), ("NumeroNF", TEXT), ("Quantidade", QUANTITY),
     ("ValorUnitario", QUANTITY), ("ValorVendaReal", MONEY),
     ("ValorCustoTotal", MONEY), ("MargemBruta", MONEY)),
    required=("VendasKey", "ItemID", "DateKey", "ProdutoKey", "ClienteKey",
              "VendedorKey", "FormaPagamentoKey", "NotaFiscalKey", "Quantidade",
              "ValorUnitario", "ValorVendaReal"),
    key="VendasKey", natural_id="ItemID", max_lengths={"NumeroNF": 50},
    foreign_keys=(_fk("ProdutoKey", "DimProduto"), _fk("ClienteKey", "DimCliente"),
                  _fk("VendedorKey", "DimVendedor"),
                  _fk("FormaPagamentoKey", "DimFormaPagamento"),
                  _fk("NotaFiscalKey", "DimNotaFiscal"), _date_fk("DateKey"))))
_add(TableSpec(
    "FatoRecebimentos",
    (("RecebimentoKey", BIG), ("RecebimentoID", BIG), ("ParcelaKey", BIG),
     ("ClienteKey", BIG), ("FormaPagamentoKey", BIG), ("SituacaoTituloKey", BIG),
     ("NotaFiscalKey", BIG), ("DataVencimentoKey", INT), ("DataRecebimentoKey", INT),
     ("ValorOriginal", MONEY), ("ValorAtual", MONEY), ("ValorRecebido", MONEY),
     ("DiasEmAtraso", INT)),
    required=("RecebimentoKey", "RecebimentoID", "ParcelaKey", "ClienteKey",
              "DataVencimentoKey", "ValorOriginal", "ValorAtual"),
    key="RecebimentoKey", natural_id="RecebimentoID",
    foreign_keys=(_fk("ParcelaKey", "DimParcela"), _fk("ClienteKey", "DimCliente"),
                  _fk("FormaPagamentoKey", "DimFormaPagamento"),
                  _fk("SituacaoTituloKey", "DimSituacaoTitulo"),
                  _fk("NotaFiscalKey", "DimNotaFiscal"),
                  _date_fk("DataVencimentoKey"), _date_fk("DataRecebimentoKey"))))
_add(TableSpec(
    "FatoPagamentos",
    (("FatoPagamentosKey", BIG), ("PagamentoID", BIG), ("Documento", TEXT),
     ("FormaPagamentoKey", BIG), ("SituacaoTituloKey", BIG), ("DataEmissaoKey", INT),
     ("DataVencimentoKey", INT), ("DataPagamentoKey", INT), ("ValorOriginal", MONEY),
     ("ValorAtual", MONEY), ("ValorPago", MONEY), ("DiasEmAtraso", INT)),
    required=("FatoPagamentosKey", "PagamentoID", "DataEmissaoKey",
              "DataVencimentoKey", "ValorOriginal", "ValorAtual"),
    key="FatoPagamentosKey", natural_id="PagamentoID",
    max_lengths={"Documento": 100},
    foreign_keys=(_fk("FormaPagamentoKey", "DimFormaPagamento"),
                  _fk("SituacaoTituloKey", "DimSituacaoTitulo"),
                  _date_fk("DataEmissaoKey"), _date_fk("DataVencimentoKey"),
                  _date_fk("DataPagamentoKey"))))

# Load order of the twelve keyed tables, as reports list them.
LOADED_TABLES = (
    "DimCategoria", "DimFormaPagamento", "DimSituacaoTitulo", "DimCliente",
    "DimVendedor", "DimFornecedor", "DimProduto", "DimNotaFiscal", "DimParcela",
    "FatoVendas", "FatoRecebimentos", "FatoPagamentos",
)
