"""Reference SQL (DuckDB dialect) stating what each job returns.

Each statement reads the source tables registered as views under their own
names. Surrogate keys are written as ``ROW_NUMBER() OVER (ORDER BY id)`` and
the forward-looking labels as windows over dates, so the statements check the
Spark jobs' bucketed keys and day arithmetic independently. The tests run
them with DuckDB and compare results with the jobs' output.
"""

from __future__ import annotations

from tillbook.sources.schemas import SOURCE_SCHEMAS

# Test parameters of the retention-dependent statements: as_of 2026-12-31, N = 3.
FIRST_RETAINED_YEAR = 2024


def _dk(col: str) -> str:
    """DuckDB date-to-key expression."""
    return f"(year({col}) * 10000 + month({col}) * 100 + day({col}))"


def _date_of_key(col: str) -> str:
    return f"CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE)"


WAREHOUSE_CTES = f"""
dim_categoria AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS BIGINT) AS CategoriaKey,
         id AS CategoriaID, descricao AS Descricao FROM categoria),
dim_forma AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS BIGINT) AS FormaPagamentoKey,
         id AS FormaPagamentoID, descricao AS Descricao FROM forma_pagamento),
dim_situacao AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS BIGINT) AS SituacaoTituloKey,
         id AS SituacaoTituloID, descricao AS Descricao FROM situacao_titulo),
people_tagged AS (
  SELECT id, nome AS Nome, 'Pessoa Física' AS Tipo_Pessoa FROM pessoa_fisica
  UNION ALL
  SELECT id, razao_social AS Nome, 'Pessoa Jurídica' AS Tipo_Pessoa FROM pessoa_juridica),
dim_cliente AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS BIGINT) AS ClienteKey,
         id AS ClienteID, Nome, Tipo_Pessoa
  FROM people_tagged WHERE id IN (SELECT id_cliente FROM nota_fiscal)),
dim_vendedor AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS BIGINT) AS VendedorKey,
         id AS VendedorID, nome AS Nome
  FROM pessoa_fisica WHERE id IN (SELECT id_vendedor FROM nota_fiscal)),
dim_fornecedor AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.id_fornecedor) AS BIGINT) AS FornecedorKey,
         s.id_fornecedor AS FornecedorID, j.razao_social AS Nome
  FROM (SELECT DISTINCT id_fornecedor FROM produto WHERE id_fornecedor IS NOT NULL) s
  LEFT JOIN pessoa_juridica j ON j.id = s.id_fornecedor),
dim_produto AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.id) AS BIGINT) AS ProdutoKey,
         p.id AS ProdutoID, p.nome AS Nome, c.CategoriaKey, f.FornecedorKey,
         p.valor_custo AS ValorCusto, p.valor_venda AS ValorVenda
  FROM produto p
  LEFT JOIN dim_categoria c ON c.CategoriaID = p.id_categoria
  LEFT JOIN dim_fornecedor f ON f.FornecedorID = p.id_fornecedor),
dim_nota AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS BIGINT) AS NotaFiscalKey,
         id AS NotaFiscalID, numero_nf AS NumeroNF, valor AS ValorTotal,
         CAST({_dk('data_venda')} AS INTEGER) AS DateKey FROM nota_fiscal),
dim_parcela AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS BIGINT) AS ParcelaKey,
         id AS ParcelaID, id_nota_fiscal AS NotaFiscalID, numero AS NumeroParcela,
         valor AS ValorParcela, COALESCE(vencimento, DATE '1900-01-01') AS Vencimento,
         CAST({_dk("COALESCE(vencimento, DATE '1900-01-01')")} AS INTEGER) AS DateKey
  FROM parcela),
all_dates AS (
  SELECT data_venda AS d FROM nota_fiscal
  UNION ALL SELECT vencimento FROM parcela
  UNION ALL SELECT vencimento FROM conta_receber
  UNION ALL SELECT data_recebimento FROM conta_receber
  UNION ALL SELECT emissao FROM conta_pagar
  UNION ALL SELECT vencimento FROM conta_pagar
  UNION ALL SELECT data_pagamento FROM conta_pagar),
days AS (
  SELECT CAST(unnest(generate_series(CAST(MIN(d) AS TIMESTAMP), CAST(MAX(d) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS d
  FROM all_dates),
dim_tempo AS (
  SELECT CAST({_dk('d')} AS INTEGER) AS DateKey, d AS Data,
         CAST(day(d) AS INTEGER) AS Dia, CAST(month(d) AS INTEGER) AS Mes,
         CAST(year(d) AS INTEGER) AS Ano,
         ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto',
          'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(d)] AS NomeMes,
         ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
          'Sábado', 'Domingo'][isodow(d)] AS NomeDiaSemana,
         CAST(quarter(d) AS INTEGER) AS Trimestre, isodow(d) >= 6 AS SeFimSemana
  FROM days),
sales_ext AS (
  SELECT l.id, l.id_nota_fiscal, l.id_produto, l.quantidade, l.valor_unitario,
         l.valor_venda_real, n.id_cliente, n.id_vendedor, n.id_forma_pagto, n.data_venda,
         n.numero_nf, p.valor_custo
  FROM (SELECT DISTINCT * FROM item_nota_fiscal) l
  JOIN nota_fiscal n ON n.id = l.id_nota_fiscal
  JOIN produto p ON p.id = l.id_produto),
sales_keyed AS (
  SELECT e.*, dp.ProdutoKey, dc.ClienteKey, dv.VendedorKey, df.FormaPagamentoKey,
         dn.NotaFiscalKey,
         CASE WHEN dp.ProdutoKey IS NULL THEN 'DimProduto'
              WHEN dc.ClienteKey IS NULL THEN 'DimCliente'
              WHEN dv.VendedorKey IS NULL THEN 'DimVendedor'
              WHEN df.FormaPagamentoKey IS NULL THEN 'DimFormaPagamento'
              WHEN dn.NotaFiscalKey IS NULL THEN 'DimNotaFiscal' END AS Dimension,
         CASE WHEN dp.ProdutoKey IS NULL THEN e.id_produto
              WHEN dc.ClienteKey IS NULL THEN e.id_cliente
              WHEN dv.VendedorKey IS NULL THEN e.id_vendedor
              WHEN df.FormaPagamentoKey IS NULL THEN e.id_forma_pagto
              WHEN dn.NotaFiscalKey IS NULL THEN e.id_nota_fiscal END AS MissingID
  FROM sales_ext e
  LEFT JOIN dim_produto dp ON dp.ProdutoID = e.id_produto
  LEFT JOIN dim_cliente dc ON dc.ClienteID = e.id_cliente
  LEFT JOIN dim_vendedor dv ON dv.VendedorID = e.id_vendedor
  LEFT JOIN dim_forma df ON df.FormaPagamentoID = e.id_forma_pagto
  LEFT JOIN dim_nota dn ON dn.NotaFiscalID = e.id_nota_fiscal),
sales_rows AS (
  SELECT id AS ItemID, CAST({_dk('data_venda')} AS INTEGER) AS DateKey, ProdutoKey,
         ClienteKey, VendedorKey, FormaPagamentoKey, NotaFiscalKey, numero_nf AS NumeroNF,
         quantidade AS Quantidade, valor_unitario AS ValorUnitario,
         valor_venda_real AS ValorVendaReal,
         CAST(CAST(valor_custo AS DECIMAL(38, 10)) * CAST(quantidade AS DECIMAL(38, 10))
              AS DECIMAL(18, 2)) AS ValorCustoTotal,
         CAST(CAST(valor_venda_real AS DECIMAL(38, 10))
              - CAST(valor_custo AS DECIMAL(38, 10)) * CAST(quantidade AS DECIMAL(38, 10))
              AS DECIMAL(18, 2)) AS MargemBruta
  FROM sales_keyed WHERE Dimension IS NULL),
fato_vendas AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY ItemID) AS BIGINT) AS VendasKey, * FROM sales_rows),
rec_ext AS (
  SELECT r.*, pa.id_nota_fiscal AS invoice_id, n.id_cliente
  FROM conta_receber r
  JOIN parcela pa ON pa.id = r.id_parcela
  JOIN nota_fiscal n ON n.id = pa.id_nota_fiscal),
rec_keyed AS (
  SELECT e.*, dpa.ParcelaKey, dc.ClienteKey, df.FormaPagamentoKey, ds.SituacaoTituloKey,
         dn.NotaFiscalKey,
         CASE WHEN dpa.ParcelaKey IS NULL THEN 'DimParcela'
              WHEN dc.ClienteKey IS NULL THEN 'DimCliente' END AS Dimension,
         CASE WHEN dpa.ParcelaKey IS NULL THEN e.id_parcela
              WHEN dc.ClienteKey IS NULL THEN e.id_cliente END AS MissingID
  FROM rec_ext e
  LEFT JOIN dim_parcela dpa ON dpa.ParcelaID = e.id_parcela
  LEFT JOIN dim_cliente dc ON dc.ClienteID = e.id_cliente
  LEFT JOIN dim_forma df ON df.FormaPagamentoID = e.id_forma_pagamento
  LEFT JOIN dim_situacao ds ON ds.SituacaoTituloID = e.id_situacao
  LEFT JOIN dim_nota dn ON dn.NotaFiscalID = e.invoice_id),
fato_recebimentos AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS BIGINT) AS RecebimentoKey,
         id AS RecebimentoID, ParcelaKey, ClienteKey, FormaPagamentoKey, SituacaoTituloKey,
         NotaFiscalKey, CAST({_dk('vencimento')} AS INTEGER) AS DataVencimentoKey,
         CAST({_dk('data_recebimento')} AS INTEGER) AS DataRecebimentoKey,
         valor_original AS ValorOriginal, valor_atual AS ValorAtual,
         CASE WHEN data_recebimento IS NOT NULL THEN valor_atual END AS ValorRecebido,
         CAST(date_diff('day', vencimento, data_recebimento) AS INTEGER) AS DiasEmAtraso
  FROM rec_keyed WHERE Dimension IS NULL),
fato_pagamentos AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.id) AS BIGINT) AS FatoPagamentosKey,
         p.id AS PagamentoID, p.documento AS Documento, df.FormaPagamentoKey,
         ds.SituacaoTituloKey, CAST({_dk('p.emissao')} AS INTEGER) AS DataEmissaoKey,
         CAST({_dk('p.vencimento')} AS INTEGER) AS DataVencimentoKey,
         CAST({_dk('p.data_pagamento')} AS INTEGER) AS DataPagamentoKey,
         p.valor_original AS ValorOriginal, p.valor_atual AS ValorAtual,
         CASE WHEN p.data_pagamento IS NOT NULL THEN p.valor_atual END AS ValorPago,
         CAST(date_diff('day', p.vencimento, p.data_pagamento) AS INTEGER) AS DiasEmAtraso
  FROM conta_pagar p
  LEFT JOIN dim_forma df ON df.FormaPagamentoID = p.id_forma_pagamento
  LEFT JOIN dim_situacao ds ON ds.SituacaoTituloID = p.id_situacao),
customer_days AS (
  SELECT ClienteKey, DateKey, make_date(DateKey // 10000, DateKey // 100 % 100, DateKey % 100)
         AS Dia, CAST(SUM(ValorVendaReal) AS DECIMAL(38, 2)) AS ValorDia, COUNT(*) AS Lines
  FROM fato_vendas GROUP BY ClienteKey, DateKey),
customer_outlook AS (
  SELECT *, LEAD(Dia) OVER next_days - Dia AS DaysToNext,
         CAST(SUM(ValorDia) OVER (next_days RANGE BETWEEN INTERVAL 1 DAY FOLLOWING
              AND INTERVAL 30 DAY FOLLOWING) AS DECIMAL(38, 2)) AS ValorProximos30Dias
  FROM customer_days WINDOW next_days AS (PARTITION BY ClienteKey ORDER BY Dia)),
repurchases AS (
  SELECT ClienteKey, DateKey, Dia AS DataVenda, ValorVendaReal AS Valor,
         CAST(COALESCE(DaysToNext <= 90, FALSE) AS INTEGER) AS Recompra90Dias
  FROM fato_vendas JOIN customer_outlook USING (ClienteKey, DateKey)),
late_receipts AS (
  SELECT f.*, c.vencimento AS DataVencimento, c.data_recebimento AS DataRecebimento,
         CAST(COALESCE(c.data_recebimento > c.vencimento + 30, FALSE) AS INTEGER) AS Atraso30Dias
  FROM conta_receber c JOIN fato_recebimentos f ON f.RecebimentoID = c.id),
coming_revenue AS (
  SELECT ClienteKey, Dia, ValorDia, ValorProximos30Dias
  FROM customer_outlook WHERE ValorProximos30Dias IS NOT NULL)
"""


def _with(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES.strip()}\n{select.strip()}\n"


# Source checks ---------------------------------------------------------------

SOURCE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TableName, COUNT(*) AS Rows, CAST({len(s.fields)} AS INTEGER) AS Columns "
    f"FROM {t}" for t, s in SOURCE_SCHEMAS.items())

SOURCE_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TableName, '{f.name}' AS ColumnName, "
    f"COUNT(*) - COUNT({f.name}) AS NullRows, COUNT(*) AS Rows FROM {t}"
    for t, s in SOURCE_SCHEMAS.items() for f in s.fields)


def _dup_sql(table: str) -> str:
    key = SOURCE_SCHEMAS[table].fields[0].name
    return (f"SELECT '{table}' AS TableName, "
            f"COUNT(*) FILTER (WHERE c.n > 1) AS DuplicateKeys, "
            f"COALESCE(SUM(c.n - 1) FILTER (WHERE c.n > 1), 0) AS ExtraRows, "
            f"COUNT(*) FILTER (WHERE d.nd > 1) AS ConflictingKeys "
            f"FROM (SELECT {key}, COUNT(*) AS n FROM {table} GROUP BY {key}) c "
            f"JOIN (SELECT {key}, COUNT(*) AS nd FROM (SELECT DISTINCT * FROM {table}) "
            f"GROUP BY {key}) d USING ({key})")


SOURCE_DUPLICATES_SQL = "\nUNION ALL\n".join(
    [_dup_sql(t) for t in SOURCE_SCHEMAS]
    + ["SELECT 'pessoa_fisica+pessoa_juridica' AS TableName, COUNT(*) AS DuplicateKeys, "
       "COUNT(*) AS ExtraRows, 0 AS ConflictingKeys "
       "FROM (SELECT DISTINCT id FROM pessoa_fisica) "
       "JOIN (SELECT DISTINCT id FROM pessoa_juridica) USING (id)"])

_REFS = (
    ("item_nota_fiscal", "id_nota_fiscal", "nota_fiscal"),
    ("item_nota_fiscal", "id_produto", "produto"),
    ("nota_fiscal", "id_cliente", "pessoa_fisica+pessoa_juridica"),
    ("transacoes_financeiras", "id_cliente", "pessoa_fisica+pessoa_juridica"),
    ("nota_fiscal", "id_vendedor", "pessoa_fisica"),
    ("nota_fiscal", "id_forma_pagto", "forma_pagamento"),
    ("conta_receber", "id_forma_pagamento", "forma_pagamento"),
    ("conta_pagar", "id_forma_pagamento", "forma_pagamento"),
    ("produto", "id_categoria", "categoria"),
    ("produto", "id_fornecedor", "pessoa_juridica"),
    ("parcela", "id_nota_fiscal", "nota_fiscal"),
    ("conta_receber", "id_parcela", "parcela"),
    ("conta_receber", "id_situacao", "situacao_titulo"),
    ("conta_pagar", "id_situacao", "situacao_titulo"),
)


def _parent_ids(parent: str) -> str:
    if parent == "pessoa_fisica+pessoa_juridica":
        return "SELECT id FROM pessoa_fisica UNION ALL SELECT id FROM pessoa_juridica"
    return f"SELECT id FROM {parent}"


SOURCE_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS ChildTable, '{col}' AS ChildColumn, '{p}' AS ParentTable, "
    f"COUNT(*) AS OrphanRows, COUNT(DISTINCT {col}) AS OrphanKeys FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN ({_parent_ids(p)})"
    for c, col, p in _REFS)

_LIMITS = (("categoria", "descricao", 100), ("forma_pagamento", "descricao", 100),
           ("situacao_titulo", "descricao", 100), ("pessoa_fisica", "nome", 200),
           ("pessoa_juridica", "razao_social", 200), ("produto", "nome", 200),
           ("nota_fiscal", "numero_nf", 50), ("conta_pagar", "documento", 100))

SOURCE_TEXT_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TableName, '{c}' AS ColumnName, {n} AS \"Limit\", "
    f"COUNT(*) FILTER (WHERE length({c}) > {n}) AS TooLong, "
    f"CAST(MAX(length({c})) AS INTEGER) AS MaxLength FROM {t}"
    for t, c, n in _LIMITS)

CUSTOMER_KIND_CONFLICTS_SQL = """
SELECT f.id, f.nome, j.razao_social,
       (SELECT COUNT(*) FROM nota_fiscal n WHERE n.id_cliente = f.id) AS CustomerInvoices,
       (SELECT COUNT(*) FROM nota_fiscal n WHERE n.id_vendedor = f.id) AS SellerInvoices
FROM pessoa_fisica f JOIN pessoa_juridica j ON j.id = f.id
"""

SUPPLIER_WITHOUT_COMPANY_SQL = """
SELECT id_fornecedor, COUNT(*) AS Products,
       id_fornecedor IN (SELECT id FROM pessoa_fisica) AS InPessoaFisica
FROM produto
WHERE id_fornecedor IS NOT NULL AND id_fornecedor NOT IN (SELECT id FROM pessoa_juridica)
GROUP BY id_fornecedor
"""

# Warehouse tables --------------------------------------------------------------

DIMENSION_SQL = {
    "load_dim_category": _with("SELECT * FROM dim_categoria"),
    "load_dim_payment_method": _with("SELECT * FROM dim_forma"),
    "load_dim_bill_status": _with("SELECT * FROM dim_situacao"),
    "load_dim_customer": _with("SELECT * FROM dim_cliente"),
    "load_dim_seller": _with("SELECT * FROM dim_vendedor"),
    "load_dim_supplier": _with("SELECT * FROM dim_fornecedor"),
    "load_dim_product": _with(
        "SELECT ProdutoKey, ProdutoID, Nome, CategoriaKey, FornecedorKey, ValorCusto, "
        "ValorVenda FROM dim_produto"),
    "load_dim_invoice": _with("SELECT * FROM dim_nota"),
    "load_dim_installment": _with("SELECT * FROM dim_parcela"),
    "build_dim_calendar": _with("SELECT * FROM dim_tempo"),
}

SALES_FACT_SQL = _with("SELECT * FROM fato_vendas")
SALES_REJECTS_SQL = _with(
    "SELECT id AS ItemID, Dimension, MissingID FROM sales_keyed WHERE Dimension IS NOT NULL")
RECEIVABLES_FACT_SQL = _with("SELECT * FROM fato_recebimentos")
RECEIVABLES_REJECTS_SQL = _with(
    "SELECT id AS RecebimentoID, Dimension, MissingID FROM rec_keyed WHERE Dimension IS NOT NULL")
PAYABLES_FACT_SQL = _with("SELECT * FROM fato_pagamentos")

_TABLES = (  # name, cte, key, natural id
    ("DimCategoria", "dim_categoria", "CategoriaKey", "CategoriaID"),
    ("DimFormaPagamento", "dim_forma", "FormaPagamentoKey", "FormaPagamentoID"),
    ("DimSituacaoTitulo", "dim_situacao", "SituacaoTituloKey", "SituacaoTituloID"),
    ("DimCliente", "dim_cliente", "ClienteKey", "ClienteID"),
    ("DimVendedor", "dim_vendedor", "VendedorKey", "VendedorID"),
    ("DimFornecedor", "dim_fornecedor", "FornecedorKey", "FornecedorID"),
    ("DimProduto", "dim_produto", "ProdutoKey", "ProdutoID"),
    ("DimNotaFiscal", "dim_nota", "NotaFiscalKey", "NotaFiscalID"),
    ("DimParcela", "dim_parcela", "ParcelaKey", "ParcelaID"),
    ("FatoVendas", "fato_vendas", "VendasKey", "ItemID"),
    ("FatoRecebimentos", "fato_recebimentos", "RecebimentoKey", "RecebimentoID"),
    ("FatoPagamentos", "fato_pagamentos", "FatoPagamentosKey", "PagamentoID"),
)

HIGH_WATER_MARKS_SQL = _with("\nUNION ALL\n".join(
    f"SELECT '{n}' AS TableName, COALESCE(MAX({i}), 0) AS MaxID, "
    f"COALESCE(MAX({k}), 0) AS MaxKey FROM {c}" for n, c, k, i in _TABLES))

_EXTRACTED = {"FatoVendas": ("sales_keyed", "Dimension IS NOT NULL"),
              "FatoRecebimentos": ("rec_keyed", "Dimension IS NOT NULL")}

LOAD_COUNTS_SQL = _with("\nUNION ALL\n".join(
    (f"SELECT '{n}' AS TableName, COUNT(*) AS Extracted, "
     f"COUNT(*) FILTER (WHERE {_EXTRACTED[n][1]}) AS Rejected, "
     f"COUNT(*) FILTER (WHERE NOT ({_EXTRACTED[n][1]})) AS Inserted FROM {_EXTRACTED[n][0]}")
    if n in _EXTRACTED else
    (f"SELECT '{n}' AS TableName, COUNT(*) AS Extracted, 0 AS Rejected, "
     f"COUNT(*) AS Inserted FROM {c}")
    for n, c, k, i in _TABLES))

WAREHOUSE_UNIQUE_SQL = _with("\nUNION ALL\n".join(
    [f"SELECT '{n}' AS TableName, COUNT(*) AS Rows, "
     f"(SELECT COUNT(*) FROM (SELECT {k} FROM {c} GROUP BY {k} HAVING COUNT(*) > 1)) "
     f"AS DuplicateKeys, "
     f"(SELECT COUNT(*) FROM (SELECT {i} FROM {c} GROUP BY {i} HAVING COUNT(*) > 1)) "
     f"AS DuplicateIDs, "
     f"(COUNT(*) = 0 OR (MIN({k}) = 1 AND MAX({k}) = COUNT(*) "
     f"AND COUNT(DISTINCT {k}) = COUNT(*))) AS Dense FROM {c}" for n, c, k, i in _TABLES]
    + ["SELECT 'DimTempo' AS TableName, COUNT(*) AS Rows, "
       "(SELECT COUNT(*) FROM (SELECT DateKey FROM dim_tempo GROUP BY DateKey "
       "HAVING COUNT(*) > 1)) AS DuplicateKeys, "
       "(SELECT COUNT(*) FROM (SELECT Data FROM dim_tempo GROUP BY Data "
       "HAVING COUNT(*) > 1)) AS DuplicateIDs, "
       "(COUNT(*) = 0 OR date_diff('day', MIN(Data), MAX(Data)) + 1 = COUNT(*)) AS Dense "
       "FROM dim_tempo"]))

_FKS = (
    ("DimProduto", "dim_produto", "CategoriaKey", "dim_categoria", "CategoriaKey"),
    ("DimProduto", "dim_produto", "FornecedorKey", "dim_fornecedor", "FornecedorKey"),
    ("FatoVendas", "fato_vendas", "ProdutoKey", "dim_produto", "ProdutoKey"),
    ("FatoVendas", "fato_vendas", "ClienteKey", "dim_cliente", "ClienteKey"),
    ("FatoVendas", "fato_vendas", "VendedorKey", "dim_vendedor", "VendedorKey"),
    ("FatoVendas", "fato_vendas", "FormaPagamentoKey", "dim_forma", "FormaPagamentoKey"),
    ("FatoVendas", "fato_vendas", "NotaFiscalKey", "dim_nota", "NotaFiscalKey"),
    ("FatoVendas", "fato_vendas", "DateKey", "dim_tempo", "DateKey"),
    ("FatoRecebimentos", "fato_recebimentos", "ParcelaKey", "dim_parcela", "ParcelaKey"),
    ("FatoRecebimentos", "fato_recebimentos", "ClienteKey", "dim_cliente", "ClienteKey"),
    ("FatoRecebimentos", "fato_recebimentos", "FormaPagamentoKey", "dim_forma",
     "FormaPagamentoKey"),
    ("FatoRecebimentos", "fato_recebimentos", "SituacaoTituloKey", "dim_situacao",
     "SituacaoTituloKey"),
    ("FatoRecebimentos", "fato_recebimentos", "NotaFiscalKey", "dim_nota", "NotaFiscalKey"),
    ("FatoRecebimentos", "fato_recebimentos", "DataVencimentoKey", "dim_tempo", "DateKey"),
    ("FatoRecebimentos", "fato_recebimentos", "DataRecebimentoKey", "dim_tempo", "DateKey"),
    ("FatoPagamentos", "fato_pagamentos", "FormaPagamentoKey", "dim_forma",
     "FormaPagamentoKey"),
    ("FatoPagamentos", "fato_pagamentos", "SituacaoTituloKey", "dim_situacao",
     "SituacaoTituloKey"),
    ("FatoPagamentos", "fato_pagamentos", "DataEmissaoKey", "dim_tempo", "DateKey"),
    ("FatoPagamentos", "fato_pagamentos", "DataVencimentoKey", "dim_tempo", "DateKey"),
    ("FatoPagamentos", "fato_pagamentos", "DataPagamentoKey", "dim_tempo", "DateKey"),
)

WAREHOUSE_FOREIGN_KEYS_SQL = _with("\nUNION ALL\n".join(
    f"SELECT '{t}' AS TableName, '{col}' AS ColumnName, COUNT(*) AS Orphans FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p})"
    for t, c, col, p, pc in _FKS))

# Labels and exports ----------------------------------------------------------

REPURCHASE_LABEL_SQL = _with("SELECT * FROM repurchases")
LATE_LABEL_SQL = _with("SELECT * FROM late_receipts")
REVENUE_LABEL_SQL = _with("SELECT * FROM coming_revenue")
DAILY_REVENUE_SQL = _with("SELECT * FROM customer_days")

_Y = FIRST_RETAINED_YEAR
REPURCHASE_EXPORT_SQL = _with(
    f"SELECT * FROM repurchases WHERE DataVenda >= DATE '{_Y}-01-01'")
LATE_EXPORT_SQL = _with(
    "SELECT *, CAST(DataVencimentoKey // 10000 AS INTEGER) AS ano FROM late_receipts "
    f"WHERE DataVencimentoKey // 10000 >= {_Y}")
REVENUE_EXPORT_SQL = _with(f"SELECT * FROM coming_revenue WHERE Dia >= DATE '{_Y}-01-01'")
REPURCHASE_LAKE_SQL = _with(
    "SELECT *, CAST(year(DataVenda) AS INTEGER) AS ano, "
    "CAST(month(DataVenda) AS INTEGER) AS mes FROM repurchases "
    f"WHERE DataVenda >= DATE '{_Y}-01-01'")
LATE_LAKE_SQL = _with(
    "SELECT *, CAST(DataVencimentoKey // 10000 AS INTEGER) AS ano, "
    "CAST((DataVencimentoKey // 100) % 100 AS INTEGER) AS mes FROM late_receipts "
    f"WHERE DataVencimentoKey // 10000 >= {_Y}")
REVENUE_LAKE_SQL = _with(
    "SELECT *, CAST(year(Dia) AS INTEGER) AS ano, CAST(month(Dia) AS INTEGER) AS mes "
    f"FROM coming_revenue WHERE Dia >= DATE '{_Y}-01-01'")
STAGE_TO_LAKE_SQL = _with(f"""
SELECT 'recompra' AS Slice, CAST(year(DataVenda) AS INTEGER) AS ano,
       CAST(month(DataVenda) AS INTEGER) AS mes, COUNT(*) AS Rows
FROM repurchases WHERE DataVenda >= DATE '{_Y}-01-01' GROUP BY 2, 3
UNION ALL
SELECT 'atrasos', CAST(DataVencimentoKey // 10000 AS INTEGER),
       CAST((DataVencimentoKey // 100) % 100 AS INTEGER), COUNT(*)
FROM late_receipts WHERE DataVencimentoKey // 10000 >= {_Y} GROUP BY 2, 3
UNION ALL
SELECT 'valor_30dias', CAST(year(Dia) AS INTEGER), CAST(month(Dia) AS INTEGER), COUNT(*)
FROM coming_revenue WHERE Dia >= DATE '{_Y}-01-01' GROUP BY 2, 3
""")
RETENTION_COUNTS_SQL = _with(f"""
SELECT 'recompra' AS Slice, COUNT(*) AS RowsBefore,
       COUNT(*) FILTER (WHERE DataVenda >= DATE '{_Y}-01-01') AS RowsAfter FROM repurchases
UNION ALL
SELECT 'atrasos', COUNT(*), COUNT(*) FILTER (WHERE DataVencimentoKey // 10000 >= {_Y})
FROM late_receipts
UNION ALL
SELECT 'valor_30dias', COUNT(*), COUNT(*) FILTER (WHERE Dia >= DATE '{_Y}-01-01')
FROM coming_revenue
""")
MONTH_REWRITE_SQL = _with("""
SELECT RecebimentoID, ParcelaKey, ClienteKey, FormaPagamentoKey, SituacaoTituloKey,
       NotaFiscalKey, DataVencimentoKey, DataRecebimentoKey, DataVencimento, DataRecebimento,
       ValorOriginal,
       CASE WHEN DataVencimentoKey >= 20250201 THEN CAST(ValorAtual + 1 AS DECIMAL(18, 2))
            ELSE ValorAtual END AS ValorAtual,
       ValorRecebido, DiasEmAtraso, Atraso30Dias,
       2025 AS ano, CAST((DataVencimentoKey // 100) % 100 AS INTEGER) AS mes
FROM late_receipts WHERE DataVencimentoKey BETWEEN 20250101 AND 20250228
""")

REFRESH_COUNTS_SQL = _with(f"""
SELECT 'DimCategoria' AS Name, COUNT(*) AS Rows FROM dim_categoria
UNION ALL SELECT 'DimFormaPagamento', COUNT(*) FROM dim_forma
UNION ALL SELECT 'DimSituacaoTitulo', COUNT(*) FROM dim_situacao
UNION ALL SELECT 'DimCliente', COUNT(*) FROM dim_cliente
UNION ALL SELECT 'DimVendedor', COUNT(*) FROM dim_vendedor
UNION ALL SELECT 'DimFornecedor', COUNT(*) FROM dim_fornecedor
UNION ALL SELECT 'DimNotaFiscal', COUNT(*) FROM dim_nota
UNION ALL SELECT 'DimParcela', COUNT(*) FROM dim_parcela
UNION ALL SELECT 'DimTempo', COUNT(*) FROM dim_tempo
UNION ALL SELECT 'DimProduto', COUNT(*) FROM dim_produto
UNION ALL SELECT 'FatoVendas', COUNT(*) FROM fato_vendas
UNION ALL SELECT 'FatoRecebimentos', COUNT(*) FROM fato_recebimentos
UNION ALL SELECT 'FatoPagamentos', COUNT(*) FROM fato_pagamentos
UNION ALL SELECT 'recompra', COUNT(*) FROM repurchases
  WHERE DataVenda >= DATE '{_Y}-01-01'
UNION ALL SELECT 'atrasos', COUNT(*) FROM late_receipts WHERE DataVencimentoKey // 10000 >= {_Y}
UNION ALL SELECT 'valor_30dias', COUNT(*) FROM coming_revenue WHERE Dia >= DATE '{_Y}-01-01'
""")

# Incremental runs, stated as their end state ---------------------------------

_MID = "(SELECT (MIN(id) + MAX(id)) // 2 FROM item_nota_fiscal)"

NEW_SALES_LINES_SQL = f"""
SELECT l.id AS ItemID, l.id_nota_fiscal, l.id_produto, l.quantidade, l.valor_unitario,
       l.valor_venda_real, p.valor_custo, n.id_cliente, n.id_vendedor, n.id_forma_pagto,
       n.data_venda, n.numero_nf
FROM item_nota_fiscal l
JOIN nota_fiscal n ON n.id = l.id_nota_fiscal
JOIN produto p ON p.id = l.id_produto
WHERE l.id > {_MID}
"""

SALES_ANTI_JOIN_RUNS_SQL = _with(f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY (ItemID <= {_MID}), ItemID) AS BIGINT) AS VendasKey,
       * EXCLUDE (VendasKey)
FROM fato_vendas
""")
SALES_WATERMARK_RUNS_SQL = _with(f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ItemID) AS BIGINT) AS VendasKey,
       * EXCLUDE (VendasKey)
FROM fato_vendas WHERE ItemID > {_MID}
""")
CUSTOMER_LOAD_MODES_SQL = _with("""
, first_run AS (
  SELECT * FROM people_tagged
  WHERE id IN (SELECT id_cliente FROM nota_fiscal WHERE data_venda < DATE '2024-01-01')),
second_run AS (
  SELECT * FROM people_tagged WHERE id IN (SELECT id_cliente FROM nota_fiscal)),
by_anti_join AS (
  SELECT 0 AS run, * FROM first_run
  UNION ALL
  SELECT 1, * FROM second_run WHERE id NOT IN (SELECT id FROM first_run)),
by_watermark AS (
  SELECT 0 AS run, * FROM first_run
  UNION ALL
  SELECT 1, * FROM second_run
  WHERE id > (SELECT COALESCE(MAX(id), -9223372036854775808) FROM first_run))
SELECT 'anti_join' AS Modo, CAST(ROW_NUMBER() OVER (ORDER BY run, id) AS BIGINT) AS ClienteKey,
       id AS ClienteID, Nome, Tipo_Pessoa FROM by_anti_join
UNION ALL
SELECT 'watermark', CAST(ROW_NUMBER() OVER (ORDER BY run, id) AS BIGINT), id, Nome,
       Tipo_Pessoa FROM by_watermark
""")

# Reconciliation ------------------------------------------------------------------

TRANSACTIONS_WITH_CUSTOMER_SQL = """
SELECT t.id_transacao, t.valor, t.data_transacao, t.id_cliente, t.categoria_transacao,
       t.meio_pagamento, p.Nome
FROM transacoes_financeiras t
JOIN (SELECT id, nome AS Nome FROM pessoa_fisica
      UNION ALL SELECT id, razao_social FROM pessoa_juridica) p ON p.id = t.id_cliente
"""

JOIN_LOSS_REPORT_SQL = """
WITH ids AS (SELECT id FROM pessoa_fisica UNION SELECT id FROM pessoa_juridica),
people AS (SELECT id FROM pessoa_fisica UNION ALL SELECT id FROM pessoa_juridica)
SELECT
  (SELECT COUNT(DISTINCT id_cliente) FROM transacoes_financeiras) AS TransactionKeys,
  (SELECT COUNT(*) FROM ids) AS PeopleKeys,
  (SELECT COUNT(DISTINCT id_cliente) FROM transacoes_financeiras
   WHERE id_cliente NOT IN (SELECT id FROM ids)) AS MissingKeys,
  (SELECT COUNT(*) FROM transacoes_financeiras
   WHERE id_cliente NOT IN (SELECT id FROM ids)) AS LostRows,
  (SELECT COUNT(*) FROM transacoes_financeiras WHERE id_cliente IS NULL) AS NullKeyRows,
  (SELECT COUNT(*) FROM transacoes_financeiras t JOIN people p ON p.id = t.id_cliente)
    AS JoinedRows
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT id_cliente, COUNT(*) AS Rows, CAST(SUM(valor) AS DECIMAL(38, 2)) AS Valor
FROM transacoes_financeiras
WHERE id_cliente IS NOT NULL
  AND id_cliente NOT IN (SELECT id FROM pessoa_fisica UNION SELECT id FROM pessoa_juridica)
GROUP BY id_cliente
"""

LOST_TRANSACTION_ROWS_SQL = """
SELECT id_transacao, id_cliente, valor FROM transacoes_financeiras
WHERE id_cliente IS NOT NULL
  AND id_cliente NOT IN (SELECT id FROM pessoa_fisica UNION SELECT id FROM pessoa_juridica)
"""

PLACEHOLDER_REGISTRY_SQL = """
SELECT id, nome AS Nome, false AS Placeholder FROM pessoa_fisica
UNION ALL SELECT id, razao_social, false FROM pessoa_juridica
UNION ALL
SELECT DISTINCT id_cliente, 'Sem Info', true FROM transacoes_financeiras
WHERE id_cliente IS NOT NULL
  AND id_cliente NOT IN (SELECT id FROM pessoa_fisica UNION SELECT id FROM pessoa_juridica)
"""

MONTHLY_CATEGORY_REPORT_SQL = f"""
WITH registry AS ({PLACEHOLDER_REGISTRY_SQL.strip()})
SELECT CAST(year(t.data_transacao) AS INTEGER) AS Ano,
       CAST(month(t.data_transacao) AS INTEGER) AS Mes,
       t.categoria_transacao AS Categoria_Transacao,
       CAST(COALESCE(SUM(t.valor), 0) AS DECIMAL(38, 2)) AS Valor
FROM transacoes_financeiras t JOIN registry r ON r.id = t.id_cliente
WHERE t.categoria_transacao IS NOT NULL
GROUP BY 1, 2, 3
"""

INVOICE_TOTAL_MISMATCH_SQL = """
WITH lines AS (SELECT DISTINCT id, id_nota_fiscal, valor_venda_real FROM item_nota_fiscal),
sums AS (SELECT id_nota_fiscal, SUM(valor_venda_real) AS total, COUNT(*) AS n
         FROM lines GROUP BY id_nota_fiscal)
SELECT nf.id AS NotaFiscalID, nf.numero_nf AS NumeroNF, nf.valor AS ValorInformado,
       CAST(COALESCE(s.total, 0) AS DECIMAL(38, 2)) AS ValorItens,
       CAST(nf.valor - COALESCE(s.total, 0) AS DECIMAL(38, 2)) AS Diferenca,
       COALESCE(s.n, 0) AS Linhas
FROM nota_fiscal nf LEFT JOIN sums s ON s.id_nota_fiscal = nf.id
WHERE nf.valor IS NOT NULL AND nf.valor <> COALESCE(s.total, 0)
"""

LATE_PAYABLES_LABEL_SQL = _with(f"""
SELECT PagamentoID, Documento, FormaPagamentoKey, SituacaoTituloKey, DataEmissaoKey,
       DataVencimentoKey, DataPagamentoKey,
       {_date_of_key('DataVencimentoKey')} AS DataVencimento,
       {_date_of_key('DataPagamentoKey')} AS DataPagamento,
       ValorOriginal, ValorAtual, ValorPago, DiasEmAtraso,
       CASE WHEN DiasEmAtraso > 30 THEN 1 ELSE 0 END AS Atraso30Dias
FROM fato_pagamentos
""")

SALES_MARGIN_BY_CATEGORY_MONTH_SQL = _with("""
SELECT CAST(f.DateKey // 10000 AS INTEGER) AS Ano,
       CAST((f.DateKey // 100) % 100 AS INTEGER) AS Mes,
       p.CategoriaKey, c.Descricao AS Categoria, COUNT(*) AS Linhas,
       CAST(SUM(f.ValorVendaReal) AS DECIMAL(38, 2)) AS Receita,
       COUNT(*) FILTER (WHERE f.ValorCustoTotal IS NULL) AS LinhasSemCusto,
       CAST(SUM(f.ValorCustoTotal) AS DECIMAL(38, 2)) AS Custo,
       CAST(SUM(f.MargemBruta) AS DECIMAL(38, 2)) AS MargemBruta,
       CASE WHEN SUM(f.ValorVendaReal) FILTER (WHERE f.ValorCustoTotal IS NOT NULL) <> 0
            THEN CAST(SUM(f.MargemBruta) AS DOUBLE)
                 / CAST(SUM(f.ValorVendaReal) FILTER (WHERE f.ValorCustoTotal IS NOT NULL)
                        AS DOUBLE)
       END AS MargemSobreReceita
FROM fato_vendas f
JOIN dim_produto p ON p.ProdutoKey = f.ProdutoKey
LEFT JOIN dim_categoria c ON c.CategoriaKey = p.CategoriaKey
GROUP BY 1, 2, 3, 4
""")

SELLER_MONTHLY_SALES_SQL = _with("""
SELECT CAST(f.DateKey // 10000 AS INTEGER) AS Ano,
       CAST((f.DateKey // 100) % 100 AS INTEGER) AS Mes,
       f.VendedorKey, v.VendedorID, v.Nome,
       COUNT(DISTINCT f.NotaFiscalKey) AS Notas, COUNT(*) AS Linhas,
       CAST(SUM(f.ValorVendaReal) AS DECIMAL(38, 2)) AS Receita,
       COUNT(*) FILTER (WHERE f.ValorCustoTotal IS NULL) AS LinhasSemCusto,
       CAST(SUM(f.MargemBruta) AS DECIMAL(38, 2)) AS MargemBruta
FROM fato_vendas f LEFT JOIN dim_vendedor v ON v.VendedorKey = f.VendedorKey
GROUP BY 1, 2, 3, 4, 5
""")

# As of 2026-12-31.
RECEIVABLES_AGING_SQL = """
WITH people AS (
  SELECT id, 'Pessoa Física' AS kind FROM pessoa_fisica
  UNION ALL SELECT id, 'Pessoa Jurídica' FROM pessoa_juridica),
unpaid AS (
  SELECT p.kind, r.valor_original, r.valor_atual, DATE '2026-12-31' - r.vencimento AS days
  FROM conta_receber r JOIN parcela i ON i.id = r.id_parcela
  JOIN nota_fiscal n ON n.id = i.id_nota_fiscal JOIN people p ON p.id = n.id_cliente
  WHERE n.data_venda <= DATE '2026-12-31'
    AND COALESCE(r.data_recebimento, DATE '9999-12-31') > DATE '2026-12-31')
SELECT kind AS Tipo_Pessoa,
       CASE WHEN days < 0 THEN 'not due' WHEN days < 31 THEN '0-30' WHEN days < 61 THEN '31-60'
            WHEN days < 91 THEN '61-90' ELSE 'over 90' END AS Bucket,
       COUNT(*) AS Receivables, CAST(SUM(valor_original) AS DECIMAL(38, 2)) AS ValorOriginal,
       CAST(SUM(valor_atual) AS DECIMAL(38, 2)) AS ValorAtual
FROM unpaid GROUP BY 1, 2
"""

MONTHLY_CASH_FLOW_SQL = _with("""
, moves AS (
  SELECT DataRecebimentoKey // 100 AS m, ValorRecebido AS r, 0 AS p, 0 AS ar, 0 AS ap
  FROM fato_recebimentos WHERE DataRecebimentoKey IS NOT NULL
  UNION ALL SELECT DataPagamentoKey // 100, 0, ValorPago, 0, 0
  FROM fato_pagamentos WHERE DataPagamentoKey IS NOT NULL
  UNION ALL SELECT DataVencimentoKey // 100, 0, 0, ValorAtual, 0
  FROM fato_recebimentos WHERE DataRecebimentoKey IS NULL
  UNION ALL SELECT DataVencimentoKey // 100, 0, 0, 0, ValorAtual
  FROM fato_pagamentos WHERE DataPagamentoKey IS NULL),
span AS (
  SELECT unnest(generate_series(MIN(make_date(m // 100, m % 100, 1)),
                                MAX(make_date(m // 100, m % 100, 1)), INTERVAL 1 MONTH)) AS d
  FROM moves),
sums AS (
  SELECT year(d) AS y, month(d) AS mo, COALESCE(SUM(r), 0) AS r, COALESCE(SUM(p), 0) AS p,
         COALESCE(SUM(ar), 0) AS ar, COALESCE(SUM(ap), 0) AS ap
  FROM span LEFT JOIN moves ON m = year(d) * 100 + month(d) GROUP BY 1, 2)
SELECT CAST(y AS INTEGER) AS Ano, CAST(mo AS INTEGER) AS Mes, r AS Recebido, p AS Pago,
       r - p AS Saldo, SUM(r - p) OVER (ORDER BY y, mo) AS SaldoAcumulado,
       ar AS AReceber, ap AS APagar
FROM sums
""")

PURCHASES_AFTER_RECEIPTS_SQL = _with(f"""
  SELECT r.RecebimentoID, r.DiasEmAtraso,
         CAST(COALESCE(r.DiasEmAtraso > 30, FALSE) AS INTEGER) AS Atraso30Dias,
         CAST(COUNT(s.ClienteKey) > 0 AS INTEGER) AS Comprou90Dias,
         SUM(s.ValorVendaReal) FILTER (s.sold <= r.received + 30) AS ValorProximos30Dias
  FROM (SELECT *, {_date_of_key('DataRecebimentoKey')} AS received FROM fato_recebimentos
        WHERE DataRecebimentoKey IS NOT NULL) r
  LEFT JOIN (SELECT *, {_date_of_key('DateKey')} AS sold FROM fato_vendas) s
    ON s.ClienteKey = r.ClienteKey AND s.sold > r.received AND s.sold <= r.received + 90
  GROUP BY r.RecebimentoID, r.DiasEmAtraso""")

CUSTOMER_MONTHS_SQL = _with("""
, month_ends AS (
  SELECT ClienteKey, last_day(CAST(month AS DATE)) AS Data
  FROM (SELECT ClienteKey, unnest(generate_series(date_trunc('month', MIN(Dia)),
               (SELECT MAX(Dia) FROM customer_days), INTERVAL 1 MONTH)) AS month
        FROM customer_days GROUP BY ClienteKey)),
purchases AS (
  SELECT ClienteKey, Data, CAST(Data - MAX(Dia) FILTER (Dia <= Data) AS INTEGER) AS DiasDesdeCompra,
         COUNT(*) FILTER (Dia BETWEEN Data - 89 AND Data) AS DiasDeCompra90,
         COALESCE(SUM(ValorDia) FILTER (Dia BETWEEN Data - 364 AND Data), 0) AS Valor365,
         CAST(COUNT(*) FILTER (Dia BETWEEN Data + 1 AND Data + 90) > 0 AS INTEGER) AS Recompra90Dias,
         COALESCE(SUM(ValorDia) FILTER (Dia BETWEEN Data + 1 AND Data + 30), 0) AS ValorProximos30Dias
  FROM month_ends JOIN customer_days USING (ClienteKey) GROUP BY ClienteKey, Data),
bills AS (
  SELECT f.ClienteKey, n.data_venda, r.vencimento, r.data_recebimento
  FROM fato_recebimentos f JOIN conta_receber r ON r.id = f.RecebimentoID
  JOIN parcela p ON p.id = r.id_parcela JOIN nota_fiscal n ON n.id = p.id_nota_fiscal),
late AS (
  SELECT ClienteKey, Data, COUNT(*) AS Atrasos FROM month_ends JOIN bills USING (ClienteKey)
  WHERE data_venda <= Data AND LEAST(COALESCE(data_recebimento, Data), Data) - vencimento > 30
  GROUP BY ClienteKey, Data)
SELECT ClienteID, Data, DiasDesdeCompra, DiasDeCompra90, Valor365, COALESCE(Atrasos, 0) AS Atrasos,
       Recompra90Dias, ValorProximos30Dias
FROM purchases LEFT JOIN late USING (ClienteKey, Data) JOIN dim_cliente USING (ClienteKey)
""")

INVOICE_TO_CASH_SQL = """
WITH steps AS (
  SELECT n.id AS NotaFiscalID,
         COALESCE((SELECT SUM(v) FROM (SELECT DISTINCT i.id, i.valor_venda_real AS v FROM item_nota_fiscal i
                                       WHERE i.id_nota_fiscal = n.id)), 0) AS Vendido,
         COALESCE((SELECT SUM(p.valor) FROM parcela p WHERE p.id_nota_fiscal = n.id), 0) AS Parcelado,
         COALESCE((SELECT SUM(r.valor_original) FROM conta_receber r JOIN parcela p ON p.id = r.id_parcela
                   WHERE p.id_nota_fiscal = n.id), 0) AS Cobrado,
         COALESCE((SELECT SUM(r.valor_original) FROM conta_receber r JOIN parcela p ON p.id = r.id_parcela
                   WHERE p.id_nota_fiscal = n.id AND r.data_recebimento IS NOT NULL), 0) AS Recebido
  FROM nota_fiscal n)
SELECT *, CASE WHEN Parcelado <> Vendido THEN 'parcelas' WHEN Cobrado <> Parcelado THEN 'cobranca'
               WHEN Recebido <> Cobrado THEN 'recebimento' END AS Quebra
FROM steps
"""

# On at least 5 common invoices.
PRODUCTS_BOUGHT_TOGETHER_SQL = _with("""
SELECT x.ProdutoID AS ProdutoA, y.ProdutoID AS ProdutoB, COUNT(DISTINCT f.NotaFiscalKey) AS Notas,
       COUNT(DISTINCT f.NotaFiscalKey)::DOUBLE * (SELECT COUNT(DISTINCT NotaFiscalKey) FROM fato_vendas)
       / ((SELECT COUNT(DISTINCT NotaFiscalKey) FROM fato_vendas WHERE ProdutoKey = ANY_VALUE(x.ProdutoKey))::DOUBLE
          * (SELECT COUNT(DISTINCT NotaFiscalKey) FROM fato_vendas WHERE ProdutoKey = ANY_VALUE(y.ProdutoKey))) AS Lift
FROM fato_vendas f JOIN fato_vendas g USING (NotaFiscalKey)
JOIN dim_produto x ON x.ProdutoKey = f.ProdutoKey JOIN dim_produto y ON y.ProdutoKey = g.ProdutoKey
WHERE x.ProdutoID < y.ProdutoID
GROUP BY 1, 2 HAVING COUNT(DISTINCT f.NotaFiscalKey) >= 5
""")

ORACLE_SQL: dict[str, str] = {
    "build_customer_training_table": CUSTOMER_MONTHS_SQL,
    "reconcile_invoice_to_cash": INVOICE_TO_CASH_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "purchases_after_receipts": PURCHASES_AFTER_RECEIPTS_SQL,
    "read_sources_typed": SOURCE_ROW_COUNTS_SQL,
    "check_not_null_sources": SOURCE_NULL_COUNTS_SQL,
    "check_unique_sources": SOURCE_DUPLICATES_SQL,
    "check_foreign_keys_sources": SOURCE_ORPHANS_SQL,
    "check_type_bounds_sources": SOURCE_TEXT_BOUNDS_SQL,
    "customer_kind_conflicts": CUSTOMER_KIND_CONFLICTS_SQL,
    "supplier_without_company": SUPPLIER_WITHOUT_COMPANY_SQL,
    **DIMENSION_SQL,
    "load_fact_sales": SALES_FACT_SQL,
    "sales_load_rejects": SALES_REJECTS_SQL,
    "load_fact_receivables": RECEIVABLES_FACT_SQL,
    "receivables_load_rejects": RECEIVABLES_REJECTS_SQL,
    "load_fact_payables": PAYABLES_FACT_SQL,
    "warehouse_foreign_key_check": WAREHOUSE_FOREIGN_KEYS_SQL,
    "warehouse_unique_check": WAREHOUSE_UNIQUE_SQL,
    "high_water_marks": HIGH_WATER_MARKS_SQL,
    "load_counts": LOAD_COUNTS_SQL,
    "label_repurchase_90d": REPURCHASE_LABEL_SQL,
    "label_late_30d": LATE_LABEL_SQL,
    "label_late_30d_strict": LATE_LABEL_SQL,
    "label_revenue_next_30d": REVENUE_LABEL_SQL,
    "customer_daily_revenue": DAILY_REVENUE_SQL,
    "export_repurchase_csv": REPURCHASE_EXPORT_SQL,
    "export_late_csv": LATE_EXPORT_SQL,
    "export_revenue_csv": REVENUE_EXPORT_SQL,
    "lake_repurchase": REPURCHASE_LAKE_SQL,
    "lake_late": LATE_LAKE_SQL,
    "lake_revenue": REVENUE_LAKE_SQL,
    "csv_stage_to_lake": STAGE_TO_LAKE_SQL,
    "retention_counts": RETENTION_COUNTS_SQL,
    "extract_new_sales_lines": NEW_SALES_LINES_SQL,
    "incremental_sales_load_anti_join": SALES_ANTI_JOIN_RUNS_SQL,
    "incremental_sales_load_watermark": SALES_WATERMARK_RUNS_SQL,
    "incremental_customer_load_modes": CUSTOMER_LOAD_MODES_SQL,
    "transactions_with_customer": TRANSACTIONS_WITH_CUSTOMER_SQL,
    "join_loss_report": JOIN_LOSS_REPORT_SQL,
    "orphan_transactions": ORPHAN_TRANSACTIONS_SQL,
    "add_placeholder_members": PLACEHOLDER_REGISTRY_SQL,
    "monthly_category_report": MONTHLY_CATEGORY_REPORT_SQL,
    "lost_transaction_rows": LOST_TRANSACTION_ROWS_SQL,
    "invoice_total_mismatch": INVOICE_TOTAL_MISMATCH_SQL,
    "payables_late_30d": LATE_PAYABLES_LABEL_SQL,
    "sales_margin_by_category_month": SALES_MARGIN_BY_CATEGORY_MONTH_SQL,
    "seller_monthly_sales": SELLER_MONTHLY_SALES_SQL,
    "receivables_aging": RECEIVABLES_AGING_SQL,
    "monthly_cash_flow": MONTHLY_CASH_FLOW_SQL,
}
