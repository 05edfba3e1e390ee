"""Vectorized validation of EAN-13 barcodes."""

import numpy as np
import pandas as pd

# EAN-13 checksum weights, from left to right.
_EAN13_WEIGHTS = (1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1)


def check_barcodes(barcodes: pd.Series) -> pd.Series:
    """Label barcodes ``valid``, ``bad_check_digit`` or ``malformed``, ignoring spaces and hyphens."""
    normalized = barcodes.astype("string[pyarrow]").str.replace("[ -]", "", regex=True)
    is_well_formed = (normalized.str.len() == 13) & ~normalized.str.contains("[^0-9]")
    ascii_codes = np.frombuffer(
        "".join(normalized[is_well_formed]).encode(), dtype=np.uint8
    )
    checksums = (ascii_codes.reshape(-1, 13) - ord("0")) @ np.array(_EAN13_WEIGHTS)

    statuses = pd.Series("malformed", index=barcodes.index)
    statuses[is_well_formed] = np.where(checksums % 10 == 0, "valid", "bad_check_digit")
    return statuses
