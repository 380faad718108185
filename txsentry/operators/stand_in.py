"""The stand-in forest as a NumPy classifier with ``predict_proba``.

Gives the same scores as the column expression in
:mod:`txsentry.functions.scoring`, for callers whose models are Python
objects and to exercise the Python scoring path.
"""

from __future__ import annotations

import numpy as np


class StandInForestClassifier:
    """Three fixed trees over (amount, latitude, longitude, currency, type, category codes)."""

    def predict_proba(self, features) -> np.ndarray:
        x = np.asarray(features, dtype=float)
        amount, lat, lon, cur, typ, cat = (x[:, i] for i in range(6))
        t1 = np.where(amount <= 400, 50, np.where(amount <= 2000, 700, 950))
        t2 = np.where(typ == 0, np.where(amount <= 150, 100, 900), np.where(cat == 13, 800, 200))
        t3 = np.where(lat <= 45, np.where(cur == 0, 100, 500), np.where(lon <= 10, 600, 950))
        p = (t1 + t2 + t3).astype(float) / 3000.0
        return np.column_stack([1.0 - p, p])
