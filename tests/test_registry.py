"""Token config parsing: comments, blanks, tabs, runs of spaces, mixed-case hex, bad lines."""

from chainframe.sources.registry import rejected_config_lines, token_registry

A = "0xAbCdEf0123456789aBcDeF0123456789AbCdEf01"
B = "0x" + "11" * 20

# Made-up config lines for the test, including malformed ones.
LINES = [
    ("n1", 1, "# tokens of n1"),
    ("n1", 2, ""),
    ("n1", 3, "   "),
    ("n1", 4, f"Tether\t{A}  100 USDT 6  "),
    ("n1", 5, f"# Old {B} 5 OLD 18"),
    ("n1", 6, f"Dup {A} 7 DUP 2"),
    ("n1", 7, f"Bad 0x1234 1 BAD 18"),
    ("n1", 8, f"Short {B} 1 SHORT"),
    ("n1", 9, f"Neg {B} -1 NEG 18"),
    ("n2", 1, f"Tether {A} 0 USDT 6"),
]


def test_registry_parses_and_first_line_wins(spark):
    cfg = spark.createDataFrame(LINES, "network string, line_no int, line string")
    rows = {(r["network"], bytes(r["address"]).hex()): r.asDict() for r in token_registry(cfg).collect()}
    a = bytes.fromhex(A[2:]).hex()
    assert set(rows) == {("n1", a), ("n2", a)}
    t = rows[("n1", a)]
    assert (t["name"], t["start_block"], t["symbol"], t["decimals"]) == ("Tether", 100, "USDT", 6)
    assert rows[("n2", a)]["start_block"] == 0


def test_rejected_lines_carry_a_reason(spark):
    cfg = spark.createDataFrame(LINES, "network string, line_no int, line string")
    got = {r["line_no"]: r["reason"] for r in rejected_config_lines(cfg).collect()}
    assert got == {7: "address", 8: "fields", 9: "start_block"}
