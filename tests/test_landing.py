from revsense.sources.landing import parse_csv_records, parse_json_records, parse_json_text
from revsense.sources.tables import read_csv


def _csv(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "record_id long, body string")
    return [(r.reason, r.label, r.title, r.review) for r in parse_csv_records(df).orderBy("record_id").collect()]


def test_csv_records(spark):
    # Records made up for the test, one per grammar rule.
    got = _csv(
        spark,
        [
            '"2","Great ""phone""","He said ""wow"", then left"',
            '1,,"ends with slash\\"',
            "",
            '\ufeff"1","t","r"',
            '"2","multi\nline","x"',
            "label,title,review",
            '"label",title,review',
            "1,two",
            "1,2,3,4",
            '2,"open quote,r',
            '2,"ab"c,d',
            '2,x"y,z',
            '2,"a",b\n',
            "2,,",
        ],
    )
    assert got == [
        (None, "2", 'Great "phone"', 'He said "wow", then left'),
        (None, "1", "", "ends with slash\\"),
        ("empty", None, None, None),
        (None, "1", "t", "r"),
        (None, "2", "multi\nline", "x"),
        ("header", None, None, None),
        ("header", None, None, None),
        ("field_count", None, None, None),
        ("field_count", None, None, None),
        ("bad_quoting", None, None, None),
        ("bad_quoting", None, None, None),
        ("bad_quoting", None, None, None),
        ("bad_quoting", None, None, None),
        (None, "2", "", ""),
    ]


def test_csv_reader_with_doubled_quote_escape(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text('"2","Great ""phone""","He said ""wow"", then left"\n"1",,"ends with slash\\"\n')
    rows = read_csv(spark, str(path), "label string, title string, review string").collect()
    assert [tuple(r) for r in rows] == [
        ("2", 'Great "phone"', 'He said "wow", then left'),
        ("1", None, "ends with slash\\"),
    ]


def test_json_text_rules():
    # Records made up for the test.
    cases = {
        '{"label": 2, "title": "a", "review": "b"}': (None, "2", "a", "b"),
        '{"label": "2", "title": null, "extra": 1}': (None, "2", None, None),
        '{"title": "caf\\u00e9"}': (None, None, "café", None),
        '{"label": 2.0}': ("bad_type", None, None, None),
        '{"label": 1e2}': ("bad_type", None, None, None),
        '{"label": true}': ("bad_type", None, None, None),
        '{"review": 5}': ("bad_type", None, None, None),
        '[{"label": 2}]': ("not_object", None, None, None),
        '"text"': ("not_object", None, None, None),
        '{"label": 2': ("malformed", None, None, None),
        "{'label': 2}": ("malformed", None, None, None),
        '{"label": NaN}': ("malformed", None, None, None),
        '{"a": 1} {"b": 2}': ("malformed", None, None, None),
        "  ": ("empty", None, None, None),
        "": ("empty", None, None, None),
        '{"label": -12345678901234567890}': (None, "-12345678901234567890", None, None),
        '{"label": -0, "n": 1.5e3}': (None, "0", None, None),
        f'{{"label": {"7" * 5000}}}': (None, "7" * 5000, None, None),
        f'{{"label": 1, "other": [{"7" * 5000}]}}': (None, "1", None, None),
        '{"label": "1", "review": 12}': ("bad_type", None, None, None),
    }
    for text, want in cases.items():
        assert parse_json_text(text) == want, text


def test_json_records_in_spark(spark):
    df = spark.createDataFrame([(1, '{"label": 1, "review": "ok"}'), (2, "[]")], "record_id long, body string")
    got = [(r.status, r.reason, r.label, r.review) for r in parse_json_records(df).orderBy("record_id").collect()]
    assert got == [("ok", None, "1", "ok"), ("quarantined", "not_object", None, None)]


def test_declared_schema_is_enforced(spark):
    import pytest

    from revsense.sources.tables import LABEL_NAMES, SchemaMismatch, check_schema

    ok = spark.createDataFrame([("1", "Negative", 7)], "label string, display_name string, extra int")
    assert check_schema(ok, LABEL_NAMES, "label_names").columns == ["label", "display_name"]
    with pytest.raises(SchemaMismatch):
        check_schema(spark.createDataFrame([("1",)], "label string"), LABEL_NAMES, "label_names")
    with pytest.raises(SchemaMismatch):
        check_schema(spark.createDataFrame([(1, "x")], "label int, display_name string"), LABEL_NAMES, "label_names")


def test_escaped_half_of_a_pair_becomes_a_replacement_character():
    # The record is made up for the test.
    assert parse_json_text('{"label": "\\ud83d", "title": "a\\udc00b", "review": "\\ud83d\\ude00"}') == (None, "�", "a�b", "😀")
