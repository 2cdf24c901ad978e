"""Invertible Bloom lookup tables (IBLTs), vectorized over many sets of 64-bit keys.

Tables are stored as an array indexed by set, subtable, cell and field. A key is added to one cell in each subtable.
The first field holds the key sum; the second holds the checksum sum in its high 32 bits and the key count in its low
32 bits. All sums wrap on overflow, so subtracting two tables gives the table of the difference between their sets.
See Eppstein et al., "What's the Difference?", SIGCOMM 2011.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from peerlens.llm.arrays import segment_ids, mix64

NUM_SUBTABLES = 3


class PeeledKeys(NamedTuple):
    """Recovered keys, each with its table index (``owners``) and sign: 1 if added, -1 if subtracted."""

    owners: np.ndarray
    keys: np.ndarray
    signs: np.ndarray


def build_tables(key_sets: pa.ListArray, cells_per_subtable: int) -> np.ndarray:
    """Build one IBLT for each set of distinct keys."""
    tables = np.zeros((len(key_sets), NUM_SUBTABLES, cells_per_subtable, 2), np.int64)
    _update_cells(
        tables,
        segment_ids(key_sets.value_lengths().to_numpy()),
        key_sets.flatten().to_numpy(),
        1,
    )
    return tables


def count_keys(tables: np.ndarray) -> np.ndarray:
    """Count the keys in each table. The tables must represent sets, not differences."""
    return tables[:, 0, :, 1].sum(axis=1) % 2**32


def peel(tables: np.ndarray) -> tuple[PeeledKeys, np.ndarray]:
    """Decode difference tables in place by repeatedly removing keys from pure (single-key) cells.

    Returns the keys of the fully decoded tables, and a mask of the tables that were too full to decode.
    """
    recovered = [PeeledKeys(*np.zeros((3, 0), np.int64))]
    active_ids = np.arange(len(tables))
    # Each valid step permanently empties a cell, so only a checksum collision could need more steps than cells.
    for _ in range(NUM_SUBTABLES * tables.shape[2]):
        progressed = np.zeros(len(tables), bool)
        for subtable in range(NUM_SUBTABLES):
            for sign in (1, -1):
                cells = sign * tables[active_ids, subtable]
                rows, slots = np.nonzero(cells[..., 1] == _key_checksum(cells[..., 0]))
                table_ids = active_ids[rows]
                keys = cells[rows, slots, 0]
                _update_cells(tables, table_ids, keys, -sign)
                recovered.append(PeeledKeys(table_ids, keys, np.full(len(keys), sign)))
                progressed[table_ids] = True
        if not len(active_ids := np.flatnonzero(progressed)):
            break
    decode_failed = tables.any(axis=(1, 2, 3))
    peeled = PeeledKeys(*map(np.concatenate, zip(*recovered)))
    return (
        PeeledKeys(*(values[~decode_failed[peeled.owners]] for values in peeled)),
        decode_failed,
    )


def _update_cells(
    tables: np.ndarray, table_ids: np.ndarray, keys: np.ndarray, sign: int
) -> None:
    flat_tables = tables.reshape(-1)
    cells_per_subtable = tables.shape[2]
    checksums = _key_checksum(keys)
    for subtable in range(NUM_SUBTABLES):
        slots = (
            mix64(keys.view(np.uint64) + (subtable + 1)) % cells_per_subtable
        ).view(np.int64)
        cell_indices = (
            table_ids * NUM_SUBTABLES + subtable
        ) * cells_per_subtable + slots
        np.add.at(flat_tables, 2 * cell_indices, sign * keys)
        np.add.at(flat_tables, 2 * cell_indices + 1, sign * checksums)


def _key_checksum(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) << 32 | 1).view(np.int64)
