"""Seeded small source worlds with hot keys, repeats, NULLs and unknown codes.

Everything here is made up for the tests. One customer is on a third of all
invoices and transactions, one product on a third of all lines; some lines
and transactions are exact repeats; some references point to no parent.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

MONEY = pa.decimal128(18, 2)
QTY = pa.decimal128(18, 4)

SCHEMAS = {
    "categoria": [("id", pa.int64()), ("descricao", pa.string())],
    "forma_pagamento": [("id", pa.int64()), ("descricao", pa.string())],
    "situacao_titulo": [("id", pa.int64()), ("descricao", pa.string())],
    "pessoa_fisica": [("id", pa.int64()), ("nome", pa.string())],
    "pessoa_juridica": [("id", pa.int64()), ("razao_social", pa.string())],
    "produto": [("id", pa.int64()), ("id_categoria", pa.int64()), ("id_fornecedor", pa.int64()),
                ("nome", pa.string()), ("valor_venda", MONEY), ("valor_custo", MONEY)],
    "nota_fiscal": [("id", pa.int64()), ("numero_nf", pa.string()), ("valor", MONEY),
                    ("data_venda", pa.date32()), ("id_cliente", pa.int64()),
                    ("id_vendedor", pa.int64()), ("id_forma_pagto", pa.int64())],
    "item_nota_fiscal": [("id", pa.int64()), ("id_nota_fiscal", pa.int64()),
                         ("id_produto", pa.int64()), ("quantidade", QTY),
                         ("valor_unitario", QTY), ("valor_venda_real", MONEY)],
    "parcela": [("id", pa.int64()), ("id_nota_fiscal", pa.int64()), ("numero", pa.int32()),
                ("valor", MONEY), ("vencimento", pa.date32())],
    "conta_receber": [("id", pa.int64()), ("id_parcela", pa.int64()),
                      ("valor_original", MONEY), ("valor_atual", MONEY),
                      ("data_recebimento", pa.date32()), ("vencimento", pa.date32()),
                      ("id_forma_pagamento", pa.int64()), ("id_situacao", pa.int64())],
    "conta_pagar": [("id", pa.int64()), ("documento", pa.string()), ("emissao", pa.date32()),
                    ("vencimento", pa.date32()), ("data_pagamento", pa.date32()),
                    ("valor_original", MONEY), ("valor_atual", MONEY),
                    ("id_forma_pagamento", pa.int64()), ("id_situacao", pa.int64()),
                    ("descricao", pa.string())],
    "transacoes_financeiras": [("id_transacao", pa.int64()), ("valor", MONEY),
                               ("data_transacao", pa.timestamp("us")), ("id_cliente", pa.int64()),
                               ("categoria_transacao", pa.string()),
                               ("meio_pagamento", pa.string())],
}


def _m(x: float) -> Decimal:
    return Decimal(str(round(x, 2))).quantize(Decimal("0.01"))


def _q(x: float) -> Decimal:
    return Decimal(str(round(x, 3))).quantize(Decimal("0.0001"))


def make_world(folder: str, seed: int) -> str:
    """Write a world's twelve source tables as Parquet files into ``folder``."""
    r = random.Random(seed)
    start = dt.date(2023, 1, 1)
    def day() -> dt.date:
        return start + dt.timedelta(days=r.randrange(0, 1000))
    t: dict[str, list[tuple]] = {}
    t["categoria"] = [(-1, "Negativa"), (0, "Zero"), (3, "Padaria"), (7, "Bebidas ")]
    t["forma_pagamento"] = [(i, f"Forma {i}") for i in range(1, 6)]
    t["situacao_titulo"] = [(i, f"Situação {i}") for i in range(1, 5)]
    individuals = list(range(10, 60))
    companies = list(range(61, 80))
    t["pessoa_fisica"] = [(i, r.choice(["ANA", "José ", "jose", "José"]) + str(i))
                          for i in individuals]
    t["pessoa_juridica"] = [(i, f"EMPRESA {i} LTDA") for i in companies]
    t["produto"] = [(p, r.choice([3, 7, 0, -1, None, 99]), r.choice(companies + [None]),
                     f"PRODUTO {p}", r.choice([_m(r.uniform(1, 50)), None]),
                     r.choice([_m(r.uniform(0.1, 30)), _m(r.uniform(0.1, 30)), None]))
                    for p in range(100, 131)]
    hot_customer, hot_product = 10, 100
    invoices = []
    for i in range(1000, 1200):
        customer = hot_customer if r.random() < 1 / 3 else r.choice(
            individuals + companies + [999])
        seller = r.choice(individuals[:6] + [61])
        invoices.append((i, f" NF{i}" if r.random() < 0.05 else f"NF{i}",
                         r.choice([_m(r.uniform(5, 500)), None]), day(), customer, seller,
                         r.choice([1, 2, 3, 4, 5, 5, 6])))
    t["nota_fiscal"] = invoices
    lines = []
    for n in range(600):
        product = hot_product if r.random() < 1 / 3 else r.choice(list(range(101, 131)) + [555])
        invoice = r.choice([inv[0] for inv in invoices] + [9999])
        lines.append((10_000 + n * 7, invoice, product, _q(r.choice([1, 2, 0.5, 1.235])),
                      _q(r.uniform(1, 20)), r.choice([_m(r.uniform(0, 80)), _m(0)])))
    lines += r.sample(lines, 20)
    r.shuffle(lines)
    t["item_nota_fiscal"] = lines
    parcels = []
    for inv in invoices[:180]:
        for k in range(1, r.randint(1, 3) + 1):
            parcels.append((len(parcels) + 500, inv[0], k, _m(r.uniform(1, 100)),
                            None if r.random() < 0.05 else inv[3] + dt.timedelta(days=30 * k)))
    parcels.append((9_000, 7777, 1, _m(5), day()))
    t["parcela"] = parcels
    receivables = []
    for p in parcels + [(8_888, 1000, 1, _m(3), day())]:
        due = p[4] or day()
        paid = None if r.random() < 0.15 else due + dt.timedelta(days=r.randint(-10, 60))
        receivables.append((p[0] + 100_000, p[0], p[3], _m(float(p[3]) + 1), paid, due,
                            r.choice([1, 2, None, 9]), r.choice([1, 2, None, 9])))
    t["conta_receber"] = receivables
    t["conta_pagar"] = [
        (i, r.choice([f"DOC{i}", None]), d, d + dt.timedelta(days=30),
         None if r.random() < 0.2 else d + dt.timedelta(days=r.randint(0, 45)),
         _m(r.uniform(1, 90)), _m(r.uniform(1, 95)), r.choice([1, 2, 6, None]),
         r.choice([1, 2, 9, None]), r.choice([None, "linha 1\nlinha 2"]))
        for i, d in ((i, day()) for i in range(1, 80))]
    feed = []
    for i in range(300):
        customer = hot_customer if r.random() < 1 / 3 else r.choice(
            individuals + companies + [900, 901, None])
        when = dt.datetime(2024, 1, 1) + dt.timedelta(hours=r.randrange(0, 24 * 400))
        feed.append((i, r.choice([_m(r.uniform(-20, 200)), None, _m(r.uniform(1, 50))]), when,
                     customer, r.choice(["Alimentação", "alimentação", "Transporte ",
                                         "Alimentação", None]),
                     r.choice(["pix", "cartão", None])))
    feed += r.sample(feed, 10)
    t["transacoes_financeiras"] = feed
    os.makedirs(folder, exist_ok=True)
    for name, cols in SCHEMAS.items():
        schema = pa.schema(cols)
        arrays = [pa.array([row[i] for row in t[name]], type=f.type)
                  for i, f in enumerate(schema)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=schema), f"{folder}/{name}.parquet")
    return folder
