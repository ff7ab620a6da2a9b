"""Reference implementation: parse equations by recursive descent and evaluate them row by row with exact fractions."""

import re
from collections import defaultdict
from fractions import Fraction

from tests.support.compare import read_table_rows

TEMPLATE_DIMENSIONS = (
    "table_c",
    "met",
    "mcy",
    "bas",
    "cud",
    "cps",
    "rcp",
    "rpr",
    "mcb",
)
CLOSING_BRACKETS = {"(": ")", "[": "]", "{": "}"}


def bare(value):
    return None if value is None else value.split("(")[0].strip(" ")


def extract_box_codes(equation):
    return set(re.findall("[A-Za-z]+[0-9]+", equation or ""))


def is_medium(equation):
    return equation is not None and any(operator in equation for operator in "*/-")


def in_scope(equation, position):
    if "BSOC" in equation:
        return position["bank_group"] in ("BSOC", "BKSX")
    return "HSBB" not in equation or position["bank_group"] == "HSBB"


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def current(data_dir):
    rows = sorted(
        read_table_rows(data_dir, "equation_list"), key=lambda row: row["row_id"]
    )
    return {
        row["aggregate_names"]: row["equations"]
        for row in rows
        if row["aggregate_names"] is not None
    }


def simple(data_dir):
    return {
        name: equation
        for name, equation in current(data_dir).items()
        if equation is not None and not is_medium(equation)
    }


class _Parser:
    """Parse an expression into (operator, operand) pairs; an operand is a token or (opening bracket, group, expression)."""

    def __init__(self, equation):
        tokens = re.findall(r"[A-Za-z0-9£.]+|[^ \t\r\n]", equation)
        self.rest = [token for token in tokens if token not in ("BSOC", "HSBB")]

    def take(self, pattern):
        if not self.rest or not re.fullmatch(pattern, self.rest[0]):
            raise SyntaxError(pattern)
        return self.rest.pop(0)

    def expression(self):
        chain = [("+", self.operand())]
        while self.rest and self.rest[0] in ("+", "-", "*", "/"):
            chain.append((self.rest.pop(0), self.operand()))
        return chain

    def operand(self):
        if self.rest[:3] == ["[", "CountryGroup", ":"]:
            del self.rest[:3]
            group = self.take("[A-Za-z0-9]+")
            self.take(r"\(")
            subexpression = self.expression()
            self.take(r"\)")
            self.take(r"\]")
            return "(", group, subexpression
        token = self.take(r"[(\[{]|[A-Za-z£]+[0-9]+[A-Z]?|[0-9]+(\.[0-9]+)?")
        if token not in CLOSING_BRACKETS:
            return token
        subexpression = self.expression()
        self.take(re.escape(CLOSING_BRACKETS[token]))
        return token, None, subexpression


def parse(equation):
    """Return the parse tree, or None if the equation is not a valid expression."""
    parser = _Parser(equation or "")
    try:
        tree = parser.expression()
    except SyntaxError:
        return None
    return None if parser.rest else tree


def parse_medium_factors(equation):
    """Return (operator, group, signed codes) per factor, or None unless every factor is a flat sum of box codes."""
    factors = []
    for operator, operand in parse(equation) or []:
        opening_bracket, group, terms = (
            ("(", None, [("+", operand)]) if isinstance(operand, str) else operand
        )
        is_sum = all(
            sign in "+-" and isinstance(code, str) and not code[0].isdigit()
            for sign, code in terms
        )
        if opening_bracket != "(" or not is_sum:
            return None
        factors.append((operator, group, terms))
    return factors or None


def evaluate_chain(chain):
    addends = []
    for operator, value in chain:
        if operator in "+-":
            addends.append(value if operator == "+" else -value)
        else:
            addends[-1] = (
                addends[-1] * value if operator == "*" else addends[-1] / value
            )
    return sum(addends)


def has_balanced_brackets(equation):
    brackets = re.sub(r"[^()\[\]{}]", "", equation)
    while (reduced := re.sub(r"\(\)|\[\]|\{\}", "", brackets)) != brackets:
        brackets = reduced
    return not brackets


def sum_amounts(positions):
    return Fraction(
        sum(position["sum_numeric_position"] or 0 for position in positions)
    )


class ReferenceDataset:
    """In-memory box mapping, positions and country groups loaded from a data directory."""

    def __init__(self, data_dir, mapping=None):
        self.positions = read_table_rows(data_dir, "box_positions")
        mapping_rows = (
            read_table_rows(data_dir, "box_mapping") if mapping is None else mapping
        )
        self._mapping = group_by(mapping_rows, lambda row: row["boxc"])
        by_signature = group_by(
            self.positions,
            lambda row: tuple(bare(row[name]) for name in TEMPLATE_DIMENSIONS),
        )
        self._by_sheet = group_by(by_signature.items(), lambda item: item[0][0])
        self._members = {
            (row["group_name"], row["country"])
            for row in read_table_rows(data_dir, "country_groups")
        }

    def is_member(self, position, group):
        return (
            position["country"] is not None
            and (group, position["country"]) in self._members
        )

    def matching(self, codes, equation, group=None):
        allowed_values = [
            {bare(row[name]) for code in codes for row in self._mapping[code]}
            for name in TEMPLATE_DIMENSIONS
        ]
        return [
            position
            for sheet in allowed_values[0]
            for signature, positions in self._by_sheet[sheet]
            if all(
                value in allowed
                for value, allowed in zip(signature, allowed_values, strict=True)
            )
            for position in positions
            if in_scope(equation, position)
            and (group is None or self.is_member(position, group))
        ]


def _evaluate_with_status(tree, evaluate):
    if tree is None:
        return {"value": None, "status": "INVALID"}
    try:
        return {"value": float(evaluate(tree)), "status": "OK"}
    except ZeroDivisionError:
        return {"value": None, "status": "DIV_ZERO"}


def _match_factor_positions(dataset, equation):
    factors = parse_medium_factors(equation)
    return factors and [
        (
            operator,
            *(
                dataset.matching(
                    {code for sign, code in terms if sign == target_sign},
                    equation,
                    group,
                )
                for target_sign in "+-"
            ),
        )
        for operator, group, terms in factors
    ]


def _evaluate_medium_factors(factors):
    return evaluate_chain(
        [
            (operator, sum_amounts(added) - sum_amounts(subtracted))
            for operator, added, subtracted in factors
        ]
    )


def medium_aggregate_values(data_dir):
    dataset = ReferenceDataset(data_dir)
    for name, equation in current(data_dir).items():
        if is_medium(equation):
            yield {
                "aggregate_name": name,
                **_evaluate_with_status(
                    _match_factor_positions(dataset, equation), _evaluate_medium_factors
                ),
            }


def medium_values_by_period(data_dir):
    dataset = ReferenceDataset(data_dir)
    periods = {position["period_end"] for position in dataset.positions} - {None}
    for name, equation in current(data_dir).items():
        factors = (
            _match_factor_positions(dataset, equation) if is_medium(equation) else None
        )
        for period in periods if factors else []:
            period_factors = [
                (
                    operator,
                    *(
                        [row for row in positions if row["period_end"] == period]
                        for positions in positions_by_sign
                    ),
                )
                for operator, *positions_by_sign in factors
            ]
            yield {
                "aggregate_name": name,
                "period_end": period,
                "value": _evaluate_with_status(
                    period_factors, _evaluate_medium_factors
                )["value"],
            }


def equation_arithmetic_values(data_dir):
    dataset = ReferenceDataset(data_dir)
    positions_by_box = group_by(dataset.positions, lambda row: row["boxc"])

    def evaluate_equation(equation):
        def evaluate_operand(operand, groups):
            if isinstance(operand, tuple):
                _, group, subexpression = operand
                return evaluate_chain(
                    [
                        (
                            operator,
                            evaluate_operand(
                                child, groups + [group] if group else groups
                            ),
                        )
                        for operator, child in subexpression
                    ]
                )
            if operand[0].isdigit():
                return Fraction(operand)
            scoped_positions = [
                row for row in positions_by_box[operand] if in_scope(equation, row)
            ]
            return sum_amounts(
                row
                for row in scoped_positions
                if all(dataset.is_member(row, group) for group in groups)
            )

        return _evaluate_with_status(
            parse(equation), lambda tree: evaluate_operand(("(", None, tree), [])
        )

    for name, equation in current(data_dir).items():
        yield {"aggregate_name": name, **evaluate_equation(equation)}


def verdict(name, equation):
    if not (name or "").strip(" \t\r\n"):
        return "NO_NAME"
    if not (equation or "").strip(" \t\r\n"):
        return "EMPTY"
    if not has_balanced_brackets(equation):
        return "BRACKETS"
    return "OK" if parse(equation) else "SYNTAX"


def validate_equations(data_dir):
    for row in read_table_rows(data_dir, "equation_list"):
        name = row["aggregate_names"]
        yield {
            "row_id": row["row_id"],
            "aggregate_name": name,
            "verdict": verdict(name, row["equations"]),
        }


def decompose_equations(data_dir):
    for name, equation in current(data_dir).items():
        code_no = addend_no = addend_sign = factor_no = 0
        for operator, group, terms in (
            is_medium(equation) and parse_medium_factors(equation)
        ) or []:
            if operator in "+-":
                addend_no = addend_no + 1
                addend_sign = int(f"{operator}1")
                factor_no = 0
            factor_no += 1
            for sign, code in terms:
                code_no += 1
                yield {
                    "aggregate_name": name,
                    "code_no": code_no,
                    "boxc": code,
                    "addend_no": addend_no,
                    "addend_sign": addend_sign,
                    "factor_no": factor_no,
                    "exponent": -1 if operator == "/" else 1,
                    "code_sign": int(f"{sign}1"),
                    "country_group": group,
                }


def aggregate_families(data_dir):
    mapped_boxes = {row["boxc"] for row in read_table_rows(data_dir, "box_mapping")}
    boxes_by_aggregate = {
        name: extract_box_codes(equation) & mapped_boxes
        for name, equation in simple(data_dir).items()
    }
    edges_by_box = group_by(
        (
            (box, name)
            for name in boxes_by_aggregate
            for box in boxes_by_aggregate[name]
        ),
        lambda edge: edge[0],
    )
    unvisited = set(boxes_by_aggregate)
    while unvisited:
        family, frontier = set(), {unvisited.pop()}
        while frontier:
            family |= frontier
            frontier = {
                neighbor
                for name in frontier
                for box in boxes_by_aggregate[name]
                for _, neighbor in edges_by_box[box]
            } - family
        unvisited -= family
        family_boxes = set().union(*map(boxes_by_aggregate.get, family))
        family_summary = {
            "family": min(family),
            "n_aggregates": len(family),
            "n_boxes": len(family_boxes),
        }
        yield from ({"aggregate_name": name, **family_summary} for name in family)
