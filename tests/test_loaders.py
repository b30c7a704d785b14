"""File cases for the tab-separated and CSV loaders and the versioned vocabulary store.

Every file here is made up for the test, including the deliberately
malformed lines.
"""

import datetime as dt
import os
import tempfile

import pytest

from cohortforge.schemas import RAW_EXTRACTS, VOCABULARY
from cohortforge.sources import delimited, extracts, vocabulary_store

HEADER = "concept_id\tconcept_name\tdomain_id\tvocabulary_id\tconcept_class_id\tstandard_concept\tconcept_code\tvalid_start_date\tvalid_end_date\tinvalid_reason"


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def _folder():
    return tempfile.mkdtemp(prefix="cohortforge-files-")


def test_strict_concept_file_keeps_text_and_pads_short_lines(spark):
    d = _folder()
    path = _write(d, "CONCEPT.csv", [
        HEADER,
        '1\t  A "quoted name \tCondition\tSNOMED\tDisorder\tS\tC1\t20200131\t20991231\t',
        "2\tÉtat fébrile.\tCondition\tSNOMED\tDisorder\t\tC2\t19700101\t20991231\tD",
        "3\tshort\tCondition\tSNOMED\tDisorder\t\tC3\t19700101\t20991231",
    ])
    rows = sorted(tuple(r) for r in delimited.load_strict(spark, path, VOCABULARY["concept"], os.path.join(d, "out")).collect())
    assert rows[0] == (1, '  A "quoted name ', "Condition", "SNOMED", "Disorder", "S", "C1",
                       dt.date(2020, 1, 31), dt.date(2099, 12, 31), None)
    assert rows[1][1] == "État fébrile." and rows[1][5] is None and rows[1][9] == "D"
    assert rows[2][0] == 3 and rows[2][9] is None


def test_columns_are_matched_by_name(spark):
    d = _folder()
    cols = HEADER.split("\t")
    order = cols[::-1]
    values = dict(zip(cols, ["7", "Seven", "Condition", "SNOMED", "Disorder", "S", "C7", "20200101", "20991231", ""]))
    path = _write(d, "CONCEPT.csv", ["\t".join(order), "\t".join(values[c] for c in order)])
    row = delimited.load_strict(spark, path, VOCABULARY["concept"], os.path.join(d, "out")).first()
    assert row.concept_id == 7 and row.concept_name == "Seven" and row.valid_start_date == dt.date(2020, 1, 1)


@pytest.mark.parametrize(
    "bad_line",
    [
        "1\tname\tCondition\tSNOMED\tDisorder\tS\tC1\t20200131\t20991231\t\textra",
        "1\tname\tCondition\tSNOMED\tDisorder\tS\tC1\t20201341\t20991231\t",
        "x1\tname\tCondition\tSNOMED\tDisorder\tS\tC1\t20200131\t20991231\t",
        "1\t\tCondition\tSNOMED\tDisorder\tS\tC1\t20200131\t20991231\t",
    ],
    ids=["extra-field", "bad-date", "bad-id", "empty-required-name"],
)
def test_strict_load_fails_on_malformed_line(spark, bad_line):
    d = _folder()
    path = _write(d, "CONCEPT.csv", [HEADER, "2\tok\tCondition\tSNOMED\tDisorder\tS\tC2\t20200101\t20991231\t", bad_line])
    with pytest.raises(delimited.MalformedInputError):
        delimited.load_strict(spark, path, VOCABULARY["concept"], os.path.join(d, "out"))


def test_lenient_synonyms_drop_long_lines_and_null_bad_ids(spark):
    d = _folder()
    path = _write(d, "CONCEPT_SYNONYM.csv", [
        "concept_id\tconcept_synonym_name\tlanguage_concept_id",
        "1\tone\t4180186", "abc\tbad id\t4180186", "1.5\tdecimal id\t4180186", "1e3\texponent id\t4180186",
        "2\ttoo\tmany\t4180186", "3\t\t4180186", "1\tone\t4180186",
    ])
    result = delimited.load_lenient(spark, path, VOCABULARY["concept_synonym"], os.path.join(d, "out"))
    rows = sorted(result.frame.collect(), key=lambda r: (r.concept_synonym_name or "", r.concept_id or 0))
    assert result.lines_read == 7 and result.lines_dropped == 1
    assert [(r.concept_id, r.concept_synonym_name) for r in rows] == [
        (3, None), (None, "bad id"), (None, "decimal id"), (None, "exponent id"), (1, "one"), (1, "one"),
    ]


def test_csv_extract_keeps_codes_quotes_and_empty_strings(spark):
    d = _folder()
    folder = os.path.join(d, "d_icd_diagnoses.csv.gz")
    os.makedirs(folder)
    import gzip

    with gzip.open(os.path.join(folder, "part-0.csv.gz"), "wt", encoding="utf-8") as f:
        f.write('icd_code,long_title,icd_version\n')
        f.write('0010,"Cholera, due to ""vibrio""",9\n')
        f.write('"I480 ",,10\n')
        f.write('"","",9\n')
    rows = sorted(tuple(r) for r in extracts.read_csv_extract(spark, folder, RAW_EXTRACTS["d_icd_diagnoses"]).collect())
    assert rows == [("", 9, ""), ("0010", 9, 'Cholera, due to "vibrio"'), ("I480 ", 10, None)]


def _vocab_files(folder, concept_lines, synonym_lines=None):
    os.makedirs(folder, exist_ok=True)
    _write(folder, "CONCEPT.csv", [HEADER] + concept_lines)
    _write(folder, "CONCEPT_ANCESTOR.csv", [
        "ancestor_concept_id\tdescendant_concept_id\tmin_levels_of_separation\tmax_levels_of_separation", "1\t1\t0\t0",
    ])
    _write(folder, "CONCEPT_SYNONYM.csv", ["concept_id\tconcept_synonym_name\tlanguage_concept_id"] + (synonym_lines or []))


def test_vocabulary_refresh_switches_together_and_keeps_old_version_on_failure(spark):
    d = _folder()
    store = os.path.join(d, "store")
    good = os.path.join(d, "good")
    _vocab_files(good, ["1\tOne\tCondition\tSNOMED\tDisorder\tS\tC1\t20200101\t20991231\t"],
                 ["1\tuno\t4180186", "x\tbad\t4180186", "1\ttoo\tmany\tfields"])
    counts = {r.table_name: r.row_count for r in vocabulary_store.refresh_vocabulary(spark, good, store).collect()}
    assert counts == {"vocabulary": 0, "domain": 0, "concept_class": 0, "relationship": 0, "concept": 1,
                      "concept_relationship": 0, "concept_ancestor": 1, "concept_synonym": 2, "drug_strength": 0}
    report = {r.table_name: (r.lines_read, r.lines_dropped) for r in vocabulary_store.load_report(spark, store).collect()}
    assert report["concept_synonym"] == (3, 1)
    first = vocabulary_store.current_version(spark, store)

    bad = os.path.join(d, "bad")
    _vocab_files(bad, ["1\tOne\tCondition\tSNOMED\tDisorder\tS\tC1\t20200101\t20991231\t",
                       "2\tTwo\tCondition\tSNOMED\tDisorder\tS\tC2\t20201341\t20991231\t"])
    with pytest.raises(delimited.MalformedInputError):
        vocabulary_store.refresh_vocabulary(spark, bad, store)
    assert vocabulary_store.current_version(spark, store) == first
    audit = {r.table_name: r.row_count for r in vocabulary_store.row_audit(spark, store).collect()}
    assert audit == counts
