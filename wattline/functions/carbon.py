"""Energy and CO2 conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# kg of CO2 per kWh used for every conversion.
EMISSION_FACTOR = 0.502


def kwh_per_step(watts: Column, step_min: float = 1.0) -> Column:
    """Energy of ``watts`` held for ``step_min`` minutes, in kWh."""
    return watts / 1000.0 * float(step_min) / 60.0


def co2_kg(kwh: Column, factor: float = EMISSION_FACTOR) -> Column:
    return kwh * F.lit(float(factor))
