"""A tiny invented archive that exercises the awkward corners of a load."""

import datetime as dt
import os

T1 = dt.datetime(2014, 6, 1, 12, 0, 0)
T2 = dt.datetime(2016, 3, 1, 8, 30, 0)

F1 = "PKG1/ARC_00001/DS0001/00001-0001-Data.dta"
F2 = "PKG1/ARC_00001/DS0002/00001-0002-Data.dta"
F3 = "PKG2/ARC_00002/DS0001/00002-0001-Data.dta"
F12 = "PKG3/ARC_00003/DS0001/00003-0001-Data.dta"

WAVES = [
    ("ARC_00001", 1, 2018, "8th"), ("ARC_00001", 2, 2018, "8th"), ("ARC_00002", 1, 2019, "8th"),
    ("ARC_00003", 1, 2019, "12th"), ("ARC_00009", 1, None, "8th"),
]
DATA_FILES = [
    F1, F2, F3, F12,
    "PKG1/ARC_00001/DS0001/00001-0001-Data.dta.bak",   # a backup copy, not a data file
    "PKG1/ARC_00001-R2/DS0001/00001-0001-Data.dta",    # second study folder of the package
    "PKG1/notes.txt",
    "PKG1/ARC_00001/DS0001/00001-0001-Codebook.pdf",
]
CODEBOOK = [
    (1, "ARC_00001", 1, "v10", "00030", "SEX"),               # lower case matches V10
    (2, "ARC_00001", 1, "V11", "07950", "JOB OPPORTUNITY"),
    (3, "ARC_00001", 1, "V11", "07930", "EQUAL PAY"),          # same variable, second item: loses
    (4, "ARC_00001", 1, "V12 ", "07930", None),                # trailing space: never a header name
    (5, "ARC_00001", 2, "V10", "00030", "SEX"),                # file without a weight column
    (6, "ARC_00002", 1, "V20", "00030", "SEX"),
    (7, "ARC_00002", 1, "V21", "07950", "JOB OPPORTUNITY"),    # same item, another name and year
    (8, "ARC_00002", 1, "V22", "07930", "EQUAL PAY"),          # mapped column the file lacks
    (9, "ARC_00003", 1, "V30", "00030", "SEX"),                # 12th grade
    (10, "ARC_00099", 1, "V1", "00030", "SEX"),                # study missing from the catalogue
]
HEADERS = {
    F1: [("V1", "int"), ("V3", "int"), ("V5", "float"), ("V10", "byte"), ("V11", "byte"), ("V12", "byte")],
    F2: [("V1", "int"), ("V3", "int"), ("V10", "byte")],
    F3: [("V1", "int"), ("V3", "int"), ("ARCHIVE_WT", "float"), ("V20", "byte"), ("V21", "byte")],
    F12: [("V1", "int"), ("V3", "int"), ("V5", "float"), ("V30", "byte")],
}
ANSWERS = [
    (F1, 1, "V3", 101.0, T1), (F1, 1, "V5", 1.5, T1), (F1, 1, "V10", 1.0, T1), (F1, 1, "V11", 5.0, T1),
    (F1, 1, "V12", 2.0, T1), (F1, 1, "V10", 1.0, T1),           # exact repeat
    (F1, 1, "V11", 4.0, T2), (F1, 1, "V5", 1.25, T2),           # later release corrects
    (F1, 2, "V3", 102.0, T1), (F1, 2, "V5", 0.5, T1), (F1, 2, "V10", 2.0, T1), (F1, 2, "V11", 2.5, T1),
    (F1, 2, "V12", None, T1),
    (F2, 1, "V3", 1.0, T1), (F2, 1, "V10", 1.0, T1),
    (F3, 7, "V3", -3.0, T1), (F3, 7, "ARCHIVE_WT", 2.0, T1), (F3, 7, "V20", 1.0, T1), (F3, 7, "V21", 3.0, T1),
    (F3, 8, "V3", 5.0, T2), (F3, 8, "ARCHIVE_WT", 0.0, T2), (F3, 8, "V20", 1.0, T2), (F3, 8, "V21", None, T2),
    (F12, 1, "V3", 9.0, T1), (F12, 1, "V5", 1.0, T1), (F12, 1, "V30", 1.0, T1),
]


def write_archive(spark, folder, answers=ANSWERS):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))

    save("waves", WAVES, "study string, form int, year int, survey string")
    save("codebook", CODEBOOK, "seq bigint, study string, form int, varname string, irn string, vardesc string")
    save("data_files", [(p, 1000, T1) for p in DATA_FILES], "path string, length bigint, modified timestamp")
    cols = [(p, i + 1, n, s, None) for p, hdr in HEADERS.items() for i, (n, s) in enumerate(hdr)]
    save("file_columns", cols, "path string, position int, name string, storage string, label string")
    save("display_text", [(1, "question", "jobop", "en", "Jobs", 1)],
         "label_id bigint, kind string, code string, locale string, text string, sort_rank int")
    save("answers", answers, "path string, case_no bigint, varname string, value double, delivered_at timestamp")
    return folder
