"""Column functions: built-in Spark expressions only, so they stay inside code generation."""

from ebbflow.functions.geo import (adaptive_cell, cell_id, classify_zone, grid_cell,
                                   haversine_km, in_box, node_id, round_even, split_cell_id)
