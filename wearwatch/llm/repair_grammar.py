"""Weighted CYK parser that finds the minimum-cost edits to make a conversation's roles match ``(s?(ua)+)?``.

The grammar is in Chomsky normal form. A symbol is the first and last role initial of a span with only valid
transitions, such as ``ua``, or ``EMPTY_SYMBOL`` for a span of deleted turns. Terminal rules keep, rerole or delete one
turn, and binary rules combine two adjacent spans. A chart cell maps each symbol to the minimum ``(cost, audit)`` that
reduces a span of turns to that symbol, along with the resulting roles.

Every span of a valid conversation has a symbol, so a span's cell can be computed from its two subspans at any split
point. Long conversations are therefore parsed in chunks, whose cells are combined with the same rules.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import batched, product
from typing import NamedTuple

ROLES = {"u": "user", "a": "assistant"}
VALID_TRANSITIONS = ("su", "ua", "au")

EMPTY_SYMBOL = ""
_SPAN_SYMBOLS = ("ss", "su", "sa", "uu", "ua", "au", "aa")
SYMBOLS = (EMPTY_SYMBOL, *_SPAN_SYMBOLS)
_START_SYMBOLS = (EMPTY_SYMBOL, "ua", "sa")
_BINARY_RULES = {
    (left, right): left[0] + right[1]
    for left, right in product(_SPAN_SYMBOLS, repeat=2)
    if left[1] + right[0] in VALID_TRANSITIONS
} | {
    pair: symbol
    for symbol in SYMBOLS
    for pair in ((symbol, EMPTY_SYMBOL), (EMPTY_SYMBOL, symbol))
}

# A turn's terminal is either MUST_DELETE or its role (s, u, a or OTHER_ROLE), uppercased if the turn is truncated.
OTHER_ROLE = "x"
MUST_DELETE = "-"

# All spans and split points are evaluated within chunks of this many turns. Across chunks, only adjacent cells combine.
_CHART_WIDTH = 12
_MAX_CELLS = 20_000


class Repair(NamedTuple):
    """An edit sequence: its total cost, the edit initials in order, and the role initials of the resulting turns."""

    cost: int
    audit: str
    roles: str


Cell = dict[str, Repair]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                f"no cost may be negative, and an insertion must cost something; got {self}"
            )


class RepairParser:
    """Parser for terminal strings. Cells are cached by their terminals and reused across conversations."""

    def __init__(self, costs: EditCosts = EditCosts()):
        self._costs = costs
        self._insertions = {2 * role: Repair(costs.insert, "I", role) for role in ROLES}
        self._chart: dict[str, Cell] = {}

    def repair(self, terminals: str) -> Repair:
        """Return the minimum-cost repair of a conversation, breaking ties by the lexicographically smallest audit."""
        return self.finish([self.parse(terminals)])

    def parse(self, terminals: str) -> Cell:
        """Return the chart cell for one or more consecutive turns.

        Insertions are attributed to the following turn. As a result, no audit in a cell is a prefix of another, and
        appending further edits does not change their sort order.
        """
        chunks = (
            terminals[start : start + _CHART_WIDTH]
            for start in range(0, len(terminals), _CHART_WIDTH)
        )
        return _combine_cells([self._fill_chart(chunk) for chunk in chunks])

    def finish(self, cells: Sequence[Cell]) -> Repair:
        """Combine a conversation's cells, apply trailing insertions and return the best parse for a start symbol."""
        root_cell = self._close(_combine_cells(cells), in_front=False)
        return min(
            root_cell[symbol] for symbol in _START_SYMBOLS if symbol in root_cell
        )

    def _fill_chart(self, terminals: str) -> Cell:
        if len(self._chart) > _MAX_CELLS:
            self._chart.clear()
        if terminals not in self._chart:
            for length in range(1, len(terminals) + 1):
                spans = {
                    terminals[start : start + length]
                    for start in range(len(terminals) - length + 1)
                }
                self._chart |= {
                    span: self._cell(span) for span in spans if span not in self._chart
                }
        return self._chart[terminals]

    def _cell(self, span: str) -> Cell:
        """Compute a span's cell. The cells of all its subspans must already be in the chart.

        A multi-turn span is closed under insertion because its subspans are.
        """
        if len(span) == 1:
            return self._close(self._terminal_rules(span), in_front=True)
        cell: Cell = {}
        for split in range(1, len(span)):
            _apply_binary_rules(
                cell, self._chart[span[:split]], self._chart[span[split:]]
            )
        return cell

    def _terminal_rules(self, terminal: str) -> Cell:
        cell = {EMPTY_SYMBOL: Repair(self._costs.delete, "D", "")}
        if terminal != MUST_DELETE:
            original_role = terminal.lower()
            penalty = self._costs.truncated * terminal.isupper()
            cell |= {
                2 * role: Repair(self._costs.rerole + penalty, "R", role)
                for role in ROLES
            }
            if original_role != OTHER_ROLE:
                cell[2 * original_role] = Repair(penalty, "K", original_role)
        return cell

    def _close(self, cell: Cell, in_front: bool) -> Cell:
        """Compute the insertion closure by inserting turns on one side until no symbol improves."""
        while True:
            expanded = _apply_binary_rules(
                dict(cell),
                *((self._insertions, cell) if in_front else (cell, self._insertions)),
            )
            if expanded == cell:
                return cell
            cell = expanded


def _apply_binary_rules(cell: Cell, left: Cell, right: Cell) -> Cell:
    """Apply the binary rules to two adjacent cells, updating ``cell`` in place with the best repair per symbol."""
    for (left_symbol, right_symbol), symbol in _BINARY_RULES.items():
        if (first := left.get(left_symbol)) and (second := right.get(right_symbol)):
            combined = Repair(
                first.cost + second.cost,
                first.audit + second.audit,
                first.roles + second.roles,
            )
            cell[symbol] = min(cell.get(symbol, combined), combined)
    return cell


def _combine_cells(cells: Sequence[Cell]) -> Cell:
    while len(cells) > 1:
        cells = [
            _apply_binary_rules({}, *pair) if len(pair) == 2 else pair[0]
            for pair in batched(cells, 2)
        ]
    return cells[0]
