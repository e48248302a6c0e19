"""Group-based suffix array construction, following Baier, "Linear-time Suffix Sorting: A New Approach" (2016).

The *Lyndon prefix* of a suffix extends up to the next smaller suffix. The first phase groups suffixes by Lyndon
prefix, and the second sorts within each group. The algorithm needs neither symbol renaming nor recursion.
"""

from collections import defaultdict
from collections.abc import Sequence


def build_suffix_array(text: Sequence) -> list[int]:
    """Return the start offsets of all suffixes of `text` in lexicographic order, with proper prefixes sorting first."""
    return _emit_groups(*compute_lyndon_groups(text))


def compute_lyndon_groups(text: Sequence) -> tuple[list[int], list[int]]:
    """Return each suffix's previous smaller suffix (-1 if none) and its group's start index in the suffix array.

    Suffixes are first grouped by leading symbol, and groups are processed in descending order. A processed group's
    prefix extends that of each member's previous smaller suffix, which moves to a new group just above its old one.
    """
    size = len(text)
    positions_by_symbol = defaultdict(list)
    for position, symbol in enumerate(text):
        positions_by_symbol[symbol].append(position)
    # Each group is a pair: (all positions ever added, ascending; subgroups split from it, descending).
    initial_groups = {
        symbol: (positions, []) for symbol, positions in positions_by_symbol.items()
    }
    stack = [initial_groups[symbol] for symbol in sorted(initial_groups)]
    # Processed suffixes map to None. The last entry is a sentinel for position -1 and is never processed.
    group_by_position = [*map(initial_groups.__getitem__, text), ([-1], [])]
    prev_smaller = [-1] * size
    group_starts = [0] * size
    free_slots = size

    while stack:
        group_positions, subgroups = group = stack[-1]
        if subgroups:
            stack += reversed(subgroups)
            subgroups.clear()
            continue
        stack.pop()
        members = [
            position
            for position in group_positions
            if group_by_position[position] is group
        ]
        free_slots -= len(members)
        parents = []
        for position in members:
            parent = position - 1
            while (parent_group := group_by_position[parent]) is None:
                parent = prev_smaller[parent]
            (
                group_by_position[position],
                prev_smaller[position],
                group_starts[position],
            ) = (None, parent, free_slots)
            # A suffix in a singleton group is already in its final position.
            if len(parent_group[0]) > 1:
                parents.append(parent)
        # A parent of multiple members moves to a higher group once per member.
        while parents:
            splits = {}
            remaining_parents = []
            prev_parent = None
            for parent in parents:
                if parent == prev_parent:
                    remaining_parents.append(parent)
                    continue
                prev_parent = parent
                parent_group = group_by_position[parent]
                subgroup = splits.get(id(parent_group))
                if subgroup is None:
                    subgroup = splits[id(parent_group)] = ([parent], [])
                    parent_group[1].append(subgroup)
                else:
                    subgroup[0].append(parent)
                group_by_position[parent] = subgroup
            parents = remaining_parents
    return prev_smaller, group_starts


def _emit_groups(prev_smaller: list[int], group_starts: list[int]) -> list[int]:
    """Induce the suffix order from the empty suffix up. Each suffix inserts those whose Lyndon prefix ends at it."""
    size = len(prev_smaller)
    suffix_array = [size] * (size + 1)
    next_slot = list(range(1, size + 1))
    group_starts = [*group_starts, None]
    for suffix in suffix_array:
        position = suffix - 1
        while (group := group_starts[position]) is not None:
            suffix_array[next_slot[group]] = position
            next_slot[group] += 1
            group_starts[position] = None
            position = prev_smaller[position]
    return suffix_array[1:]
