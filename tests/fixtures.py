"""Small hand-built inputs with known answers.

F1 is three daily reports (30.01, 31.01 and 01.02) with the awkward cases of
the count data: a null and a 'none' warehouse, a zero-quantity line carrying
an amount, amounts whose sign disagrees with the quantity, a null amount, a
SKU that nets to zero across warehouses, a case variant of a product type and
null grouping keys.  F2 is one reconciliation run with a base file and two
other files.  All values are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from countwise.schema import REQUIRED_HEADERS

F1_AS_OF = "2024-02-01"

# snapshot, warehouse, sku, description, product_type, buying_category, qty, unit_price, amount
F1_ROWS = [
    ("30.01", "0020", "1001", "Phone A", "Cep Telefonu", "Mobile", "2", "10000", "20000"),
    ("30.01", "0020", "1002", "Laptop B", "Taşınabilir Bilgisayar", "Computing", "3", "30000", "90000"),
    ("30.01", "0030", "1003", "Tablet C", "Tabletler", "Computing", "-1", "8000", "-8000"),
    ("30.01", "0030", "1004", "IPL D", "IPL Cihazları", "Care", "4", "5000", "20000"),
    ("30.01", "0020", "1005", "Cable E", "Kablo", "Accessories", "5", "100", "500"),
    ("30.01", "0020", "1007", "Kettle G", "Mutfak", "Home", "-5", "400", "-2000"),
    ("31.01", "0020", "1001", "Phone A", "Cep Telefonu", "Mobile", "3", "12000", "36000"),
    ("31.01", "0030", "1003", "Tablet C", "Tabletler", "Computing", "-2", "8000", "-16000"),
    ("31.01", "0020", "1006", "Mouse F", "Aksesuar", "Accessories", "7", "200", "1400"),
    ("01.02", "0020", "1001", "Phone A", "Cep Telefonu", "Mobile", "4", "10000", "40000"),
    ("01.02", "0030", "1001", "Phone A", "Cep Telefonu", "Mobile", "1", "11000", "11000"),
    ("01.02", "0020", "1002", "Laptop B", "Taşınabilir Bilgisayar", "Computing", "1", "30000", "30000"),
    ("01.02", "0020", "1002", "Laptop B", "Taşınabilir Bilgisayar", "Computing", "0", "30000", "500"),
    ("01.02", "0030", "1003", "Tablet C", "Tabletler", "Computing", "-3", "8000", "24000"),
    ("01.02", "0020", "1005", "Cable E", "Kablo", "Accessories", "5", "100", None),
    ("01.02", "0020", "1007", "Kettle G", "Mutfak", "Home", "-2", "400", "-800"),
    ("01.02", "0020", "1008", "Phone H", "CEP TELEFONU", "Mobile", "2", "6000", "12000"),
    ("01.02", "0030", "1008", "Phone H", "CEP TELEFONU", "Mobile", "-2", "6000", "-12000"),
    ("01.02", None, "1009", "Phone I", "Cep Telefonu", "Mobile", "9", "1000", "9000"),
    ("01.02", "0020", "1010", None, "Tabletler", None, "1", "7000", "7000"),
    ("01.02", "none", "1011", "Fan K", "Mutfak", "Home", "1", "300", "300"),
]

F1_FILE_NAMES = {"30.01": "30.01.xlsx", "31.01": "31.01 sayim.xlsx", "01.02": "01.02.xlsx"}


def f1_tables(spark, rows=F1_ROWS, file_names=F1_FILE_NAMES, copies: int = 1):
    """count_files and count_lines DataFrames holding the F1 reports.

    ``copies`` uploads every report that many times (as separate files).
    """
    files, lines = [], []
    headers = ["Depo Yeri", *REQUIRED_HEADERS]
    base_time = dt.datetime(2024, 2, 1, 8, 0, 0)
    labels = list(file_names)
    for copy in range(copies):
        for i, label in enumerate(labels):
            file_id = copy * 100 + i + 1
            name = file_names[label] if copy == 0 else file_names[label].replace(".xlsx", f" ({copy}).xlsx")
            files.append((file_id, name, "Depo Yeri", headers, base_time + dt.timedelta(hours=file_id)))
            row_no = 1
            for r in rows:
                if r[0] != label:
                    continue
                row_no += 1
                lines.append((file_id, row_no, *r[1:], base_time + dt.timedelta(hours=file_id, seconds=row_no)))
    files_df = spark.createDataFrame(files, "file_id bigint, file_name string, warehouse_header string, "
                                            "headers array<string>, uploaded_at timestamp")
    lines_df = spark.createDataFrame(lines, "file_id bigint, row_no bigint, warehouse string, sku string, "
                                            "description string, product_type string, buying_category string, "
                                            "qty string, unit_price string, amount string, loaded_at timestamp")
    return files_df, lines_df


# source_order (0 = base file), source_row, sku, description, qty, amount
F2_ROWS = [
    (0, 1, "2001", "Alpha", "5", "500"),
    (0, 2, "2001", "Alpha", "1", "120"),
    (0, 3, "2002", "Beta", "-2", "-400"),
    (0, 4, "2003", "Gamma", "0", "0"),
    (0, 5, "2004", "Delta", "1", "50"),
    (0, 6, "2004", "Delta v2", "2", "100"),
    (0, 7, "2006", None, "4", "40"),
    (0, 8, "2007", "Eta", "abc", "70"),
    (1, 1, "2001", "Alpha other", "-6", "-660"),
    (1, 2, "2003", "Gamma", "3", "900"),
    (1, 3, "2004", "Delta", "-1", "-50"),
    (1, 4, "2005", None, "-1", "-30"),
    (2, 1, "2005", "Epsilon", "-3", "-120"),
    (2, 2, "2005", "Another name", "0", "0"),
    (2, 3, "2008", None, "2", "20"),
]


def f2_tables(spark, run_id: int = 7):
    """recon_files and recon_lines DataFrames holding the F2 run."""
    files = [(10 + order, run_id, "base" if order == 0 else "other", order,
              f"00{2 + order}0_{order}.xlsx", dt.datetime(2024, 2, 1, 9, order, 0))
             for order in range(3)]
    lines = [(10 + o, row + 1, sku, desc, qty, amount) for o, row, sku, desc, qty, amount in F2_ROWS]
    files_df = spark.createDataFrame(files, "file_id bigint, run_id bigint, role string, upload_order int, "
                                            "file_name string, uploaded_at timestamp")
    lines_df = spark.createDataFrame(lines, "file_id bigint, row_no bigint, sku string, description string, "
                                            "qty string, amount string")
    return files_df, lines_df
