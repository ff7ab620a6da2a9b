"""A small dataset covering as many edge cases as possible.

All data is synthetic, including the model replies and the deliberately malformed files.
"""

import json
import random

from tests.support.build import (
    SUM_WHERE,
    box,
    make_registry_entry,
    make_equation_rows,
    make_form_file,
    make_form_xml,
    make_timestamp,
    month_end,
    parsed,
    make_position,
    make_reply,
    make_upload,
)

SPECIAL_CHARS_LABEL = "k3 (it's \"odd\"; (a) AND (z = 'b') OR \\n 100%s) "
WIDE_MAPPING = [
    box(f"W{n}", table_c=f"S{n % 3}", mcy=f"m{n % 7}", cps=f"c{n % 5}", cud=f"u{n % 4}")
    for n in range(40)
]
MAPPING = [
    box("A1", mcy="k1 (Loans)", cud="eur"),
    box("A1", mcy="k1 (Loans)", cud="eur"),
    box("A2", mcy="k2", cud="gbp (£)"),
    box("A2", mcy=" k2  (Bonds (listed))", cud="gbp (£)"),
    box("A3", mcy=SPECIAL_CHARS_LABEL, mcb=None),
    box("A4", mcy="k1", cud="eur", row_map="r2"),
    box("A5", mcy="k5"),
    box("A5", mcy="k6", rpr=None),
    box("A6", table_c=None, mcy=None),
    box("A7", mcy="", cud="(only a label)"),
    box("A8", mcy="\U0001f600", cud="None"),
    box("A8", mcy="～", cud="k\t(tab stays)"),
    box("A£41", table_c="T2 (old)", mcy="k7"),
    box("AU6Q", table_c="T2", mcy="k8"),
    box("Idle1", table_c="T9"),
    box("chain2", table_c="T3"),
    box("A1 ", mcy="padded"),
    box("it's", mcy="k9 ) ("),
    box(None, mcy="k1"),
    *WIDE_MAPPING,
]

EQUATIONS = [
    ("pair", "A5"),
    ("pair", "A1 + A2"),
    ("pair", "A1 + A2"),
    ("Pair", "(A2+A1+A1)"),
    ("pair ", "BSOC A1 +\tA2\r\n"),
    ("both", "HSBB BSOC {A1 + A2}"),
    ("hsbb", "[A1 + A3 + Gone9 + Gone10] HSBB"),
    ("lower", "bsoc A1"),
    ("nulls", "A3 + A5 + A6 + A7 + A8"),
    ("subset", "A1"),
    ("idle", "Idle1 + Gone1"),
    ("unmapped", "Gone1"),
    ("old style", "A£41 + AU6Q"),
    ("wide", " + ".join(row["boxc"] for row in WIDE_MAPPING)),
    ("middling", "W1 + W2 + W3 + W4"),
    ("nearly", "W1 + W2 + W3 + W9"),
    ("context", "[ CountryGroup: ZONE14(A1 + A2) ]"),
    ('a/b, "c" 5%', "A1\u00a0+\u00a0A2"),
    ("withdrawn", "A1"),
    ("withdrawn", None),
    ("empty", ""),
    ("blank", " \t"),
    ("", "A1"),
    (" ", "A2"),
    (None, "A1"),
    ("prose", "to be agreed"),
    ("reversed", ") A1 ("),
    ("crossed", "[(A1])"),
    ("hollow", "A1 + ()"),
    ("newline", "A1 + A2\u2028"),
    ("chain1", "chain2 + chain3 + A1"),
    ("chain2", "HSBB chain3 + A2"),
    ("chain3", "chain4 + A3 + minus1"),
    ("chain4", "A1 + A5"),
    ("self1", "self1 + A1"),
    ("loop1", "loop2 + chain4"),
    ("loop2", "loop3"),
    ("loop3", "loop1 + bridge1"),
    ("bridge1", "self1"),
    ("above1", "loop2 + A2"),
    ("minus1", "A1 - A2"),
    (
        "weights",
        "[CountryGroup:ZONE14( A1 + A2 )] * (A3 + A5 - A1 - A1) / [ CountryGroup: Total(A1 + A2) ]",
    ),
    ("precedence", "BSOC A1-A2*A3/A5+A£41 / AU6Q"),
    ("inner marker", "(A1 HSBB + A2) / [ HSBB CountryGroup : Total ( A1 - A3 ) HSBB ]"),
    ("by zero", "A1 / (A2 - A2) * A3"),
    ("by nothing", "A1 / Gone1"),
    ("all unmapped", "Gone1 - Gone2"),
    ("no such group", "[CountryGroup: Nowhere(A1)] - A6 - A7"),
    ("nested", "{(A1 + A2) * 0.5 - [A3 / 12]} / (1.25 * (A5))"),
    (
        "contexts",
        "[CountryGroup: Total(A1 - [CountryGroup: ZONE14((A1) + A2)] + A2)] - A1",
    ),
    ("exact zero", "A2 / (A1 / 3 * 3 - A1)"),
    ("constant", "1 - 2 - 3 * 4 / 8"),
    ("late close", "[CountryGroup: Total(A1) - A2]"),
    ("unary", "-A1"),
    ("adjacent", "A1 A2 - A3"),
    ("n/a", "n/a"),
]


def _make_positions():
    rng = random.Random(7)
    unmapped_boxes = [
        box("A1", mcy="k1", cud="gbp"),
        box("a1", mcy="k1 (loans)", cud="eur"),
        box("A2", mcy="k2", mcb=None),
    ]
    mixed_dimension_boxes = [
        box(
            "W1", table_c=f"S{n % 2}", mcy=f"m{n % 9}", cps=f"c{n % 6}", cud=f"u{n % 5}"
        )
        for n in range(60)
    ]
    rows = [
        make_position(
            position_id,
            rng.choice(
                rng.choice(
                    [MAPPING[:14], MAPPING[15:], unmapped_boxes, mixed_dimension_boxes]
                )
            ),
            rng.choice(
                [None, 0, *(rng.randrange(-20_000, 900_000) / 100 for _ in range(8))]
            ),
            reporter_id=rng.choice([None, 1, 2, 3, 4, 5]),
            bank_group=rng.choice([None, "BSOC", "BKSX", "HSBB", "bsoc", "ALL", ""]),
            period_end=rng.choice([None, *map(month_end, range(1, 10))]),
            received_at=make_timestamp(
                rng.choice([2, 3, 9, 10]), rng.choice([1, 2, 3]), rng.choice([0, 23])
            ),
            country=rng.choice([None, "XA", "XB", "XC", ""]),
        )
        for position_id in range(900)
    ]
    return rows + rows[:40] + rows[:5]


FORMS = [
    make_form_file(
        "a.xml",
        make_timestamp(1),
        make_form_xml("A", "1.1", MAPPING[:10] + [{"boxc": "", "note": "no box"}, {}]),
    ),
    make_form_file(
        "a copy.xml",
        make_timestamp(1),
        make_form_xml(
            "A",
            "1.1",
            [{**MAPPING[0], "note": 'a,"b"\nc', "row_no": "9"}, *MAPPING[2:9]],
        ),
    ),
    make_form_file(
        "_a:2.xml",
        make_timestamp(7),
        '\ufeff<?xml version="1.0" encoding="UTF-8"?>'
        + make_form_xml(
            "A",
            "1.10",
            [
                box("A1", mcy="k1 (Credit)", cud="eur"),
                box("A2", mcy="k9"),
                box("Gone9", tya="", Unit="£"),
                MAPPING[4],
            ],
            extra="<!-- <boxCodeMapping boxc='X1'/> --><retired><boxCodeMapping boxc='X2'/></retired>",
        ),
    ),
    make_form_file(
        "late.xml",
        make_timestamp(8),
        make_form_xml(
            "A", "1.1", [box("A5", mcy="k1"), box("A5", mcy="k1"), box("A1")]
        ),
    ),
    make_form_file(
        "annex.xml",
        make_timestamp(3),
        make_form_xml("A", "1.1", [box("A7")], tag="annexMapping"),
    ),
    make_form_file(
        "w1.xml", make_timestamp(2), make_form_xml("../W é", "1", WIDE_MAPPING)
    ),
    make_form_file("w2.xml", make_timestamp(9), make_form_xml("../W é", "", [])),
    make_form_file("bare.xml", make_timestamp(9), make_form_xml("B", "1", [{}, {}])),
    make_form_file(
        "no version.xml",
        make_timestamp(2),
        "<mapping formName='C'><boxCodeMapping boxc='C1'/></mapping>",
    ),
    make_form_file(
        "cut.xml", make_timestamp(2), make_form_xml("C", "1", [box("C1")])[:-3]
    ),
    make_form_file("two roots.xml", make_timestamp(2), make_form_xml("C", "2", []) * 2),
    make_form_file("empty.xml", make_timestamp(8), ""),
    make_form_file(
        "upper.XML", make_timestamp(2), make_form_xml("D", "1", [box("D1")])
    ),
    make_form_file(
        "old/d.xml", make_timestamp(2), make_form_xml("D", "2", [box("D1")])
    ),
]

UPLOADS = [
    make_upload(
        "1.csv",
        make_timestamp(1),
        "new,A5",
        '"a, ""b""",A1 + A3',
        ",A1",
        "short",
        "long,A6,surplus",
        " \t",
        " x , A2 ",
        '"",""',
    ),
    make_upload(
        "2.csv",
        make_timestamp(1),
        "A1 + A2,x,new\r",
        "\r",
        "A1 - A2,,minus\r",
        "Gone1,,lost",
        header="\ufeffequations,note,aggregate_names\r",
    ),
    make_upload(
        "0.csv",
        make_timestamp(2),
        "pair,A3",
        "flip,A1",
        "flip,A1 / A2",
        "deep,(A1 + 2) * 3",
        "bad,A1 +",
        header='\n"aggregate_names","equations"',
    ),
    make_upload(
        "wrong.csv", make_timestamp(3), "new,A1", header="aggregate_names, equations"
    ),
    make_upload("_empty.csv", make_timestamp(3), header=""),
    make_upload("header only.csv", make_timestamp(3)),
    make_upload("desk/7.txt", make_timestamp(3), "desk,A7 + A8"),
]

_QUOTED_LABEL = SPECIAL_CHARS_LABEL.replace('"', '""')
REGISTRY = [
    make_registry_entry(1, "pair", "A5", SUM_WHERE + "(boxc = 'A5');"),
    make_registry_entry(
        2,
        "pair",
        "A2 + A1",
        SUM_WHERE + "(BOXC = 'A1' OR boxc = \"A2\" OR boxc = 'A1') AND\n (mcy = 'k2');",
    ),
    make_registry_entry(
        3,
        "Pair",
        "A1",
        SUM_WHERE + "(table_c = 'T1') AND (mcy = 'k1') AND (cps = 'x0');",
    ),
    make_registry_entry(4, "Pair", "A1 + A2", None),
    make_registry_entry(
        5,
        "hsbb",
        "A3",
        SUM_WHERE + f"(mcy = \"{_QUOTED_LABEL}\") AND (mcb IS NULL OR MCB = 'None');",
    ),
    make_registry_entry(
        6,
        "nulls",
        "A6",
        "SELECT\tSUM ( sum_numeric_position )FROM box_positions WHERE(boxc='A6'OR boxc IS\nNULL)AND(z='x0') ;",
    ),
    make_registry_entry(
        7,
        "twice",
        "A1 + A2",
        SUM_WHERE + "(boxc = 'A1' OR boxc = 'A2') AND (boxc = 'A2');",
    ),
    make_registry_entry(
        8,
        "never",
        "A1",
        SUM_WHERE + "(boxc = 'A1') AND (mcb = 'x0') AND (mcb IS NULL);",
    ),
    make_registry_entry(
        9, "../up", None, SUM_WHERE + "(mcy = '' OR mcy = 'NULL' OR mcy IS NULL);"
    ),
    make_registry_entry(10, "mixed", "A1", SUM_WHERE + "(boxc = 'A1' OR z = 'x0');"),
    make_registry_entry(11, "cut", "A1", SUM_WHERE + "(boxc = 'A1') AND (z = 'x"),
    make_registry_entry(12, "column", "A1", SUM_WHERE + "(country = 'XA');"),
    make_registry_entry(13, "dangling", "A1", SUM_WHERE + "(boxc = 'A1') AND;"),
    make_registry_entry(14, "two", "A1", SUM_WHERE + "(boxc = 'A1'); SELECT 1;"),
    make_registry_entry(15, "lower", "A1", SUM_WHERE + "(boxc = 'A1' or boxc = 'A2');"),
    make_registry_entry(16, None, "A1", SUM_WHERE + "(boxc = 'A1');"),
    make_registry_entry(17, "é" * 300, "A1", ""),
    make_registry_entry(18, "unscripted", None, None),
    make_registry_entry(19, "", "to be agreed", SUM_WHERE + "(boxc IS NULL);"),
    make_registry_entry(
        20,
        "subset",
        "A1",
        SUM_WHERE + "(boxc = 'it''s') AND (table_c IS NULL OR table_c = 'T1');",
    ),
    make_registry_entry(
        21,
        "nothing",
        "A3",
        SUM_WHERE + "(boxc = 'A3') AND (mcb = 'a') AND (mcb = 'b');",
    ),
    make_registry_entry(22, "joined", "A1", SUM_WHERE + "(boxc = 'A1') (z = 'x0');"),
]

_LOOKUP = "SELECT * FROM box_mapping WHERE boxc IN "
REPLIES = [
    make_reply(
        1,
        "lookup",
        [("a", "A1 + A2"), ("b", "A3"), (None, None)],
        f"```{_LOOKUP}('A1', 'A2','A1');\n{_LOOKUP}('a3');```",
    ),
    make_reply(
        2,
        "lookup",
        [("a", "A1"), ("b", "A2")],
        f"I SELECT these: {_LOOKUP}('A1');SELECT*FROM box_mapping\nWHERE boxc IN('it''s' , '') ;",
    ),
    make_reply(
        3,
        "lookup",
        [("a", "A1"), ("a", "A1")],
        f"{_LOOKUP}(); {_LOOKUP}(\"A1\"); {_LOOKUP}('A1');",
    ),
    make_reply(4, "lookup", [("a", "A1")], None),
    make_reply(
        5,
        "final",
        [("pair", "A1"), ("b", None), ("c", "A11")],
        "SELECT * FROM (SELECT * FROM t) 'A1';SELECT 1; SELECT *\n';' select * x;",
    ),
    make_reply(6, "final", [], "SELECT * FROM t;"),
    make_reply(7, "final", [(None, "A1")], "Sorry. SELECT * FROM t"),
    make_reply(8, "other", [("a", "A1")], "SELECT 'A11';"),
]

_ENTRY = {
    "aggregate_name": 'é "a"',
    "Equation": parsed("A1 + A1"),
    "SQL_Query": "SELECT * FROM (SELECT * FROM t);",
}
_PAYLOADS = [
    json.dumps([_ENTRY, _ENTRY], indent=4),
    json.dumps(
        [
            {"SQL_Query": None, "desk": "north", "prompt_version": 3, "priority": 1},
            {},
            {"Equation": None},
        ]
    ),
    json.dumps(
        [{"Equation": {"box_codes": ["A1", None], "more": 1}}], ensure_ascii=False
    )
    + "\n",
    json.dumps([_ENTRY])[:-1],
    json.dumps([_ENTRY]) + " and more",
    json.dumps([_ENTRY]) + "]",
    json.dumps([_ENTRY]) + ", []",
    json.dumps([_ENTRY, 1]),
    json.dumps([_ENTRY, None]),
    json.dumps(_ENTRY),
    "[{'aggregate_name': 'a'}]",
    "[]",
    "null",
    "",
    None,
]
BATCHES = [
    {"batch_id": batch_id, "written_at": make_timestamp(), "payload": payload}
    for batch_id, payload in enumerate(_PAYLOADS)
]

_COUNTRY_GROUP_MEMBERS = [
    ("Total", "XA"),
    ("Total", "XA"),
    ("Total", "XB"),
    ("ZONE14", "XB"),
    ("ZONE14", "XC"),
    ("ZONE14", None),
]

TABLES = {
    "box_mapping": MAPPING,
    "box_positions": _make_positions(),
    "country_groups": [
        {"group_name": group, "country": country}
        for group, country in _COUNTRY_GROUP_MEMBERS
    ],
    "entry_batches": BATCHES + BATCHES[:1],
    "equation_files": UPLOADS,
    "equation_list": make_equation_rows(EQUATIONS),
    "mapping_forms": FORMS,
    "model_replies": REPLIES,
    "script_registry": REGISTRY,
}
