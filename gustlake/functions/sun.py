"""Solar geometry and daily irradiation formulas from FAO Irrigation and Drainage Paper 56."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import acos, cos, dayofyear, radians, signum, sin, tan, when

# Extraterrestrial irradiance (kW/m^2), its relative annual variation, and the Earth's axial tilt
# and declination phase (radians).
SOLAR_CONSTANT = 1.367
ECCENTRICITY_CORRECTION = 0.033
AXIAL_TILT = 0.409
DECLINATION_PHASE = 1.39

# Fraction of that irradiance reaching the ground when overcast, and the extra fraction when clear.
OVERCAST_TRANSMITTANCE = 0.25
CLEAR_SKY_GAIN = 0.5


def _orbit_angle(date: Column) -> Column:
    return 2 * math.pi / 365 * dayofyear(date)


def _declination(date: Column) -> Column:
    return AXIAL_TILT * sin(_orbit_angle(date) - DECLINATION_PHASE)


def _sunset_angle(lat: Column, date: Column) -> Column:
    """Return the sunset hour angle, from 0 (polar night) to pi (polar day)."""
    cosine = -tan(radians(lat)) * tan(_declination(date))
    return acos(when(F.abs(cosine) > 1, signum(cosine)).otherwise(cosine))


def day_length(lat: Column, date: Column) -> Column:
    """Return the number of hours from sunrise to sunset."""
    return 24 / math.pi * _sunset_angle(lat, date)


def daily_irradiation(lat: Column, date: Column, clear_fraction: Column) -> Column:
    """Return the daily irradiation on a horizontal surface in kWh/m^2."""
    lat_rad = radians(lat)
    declination = _declination(date)
    sunset_angle = _sunset_angle(lat, date)
    geometry_factor = sunset_angle * sin(lat_rad) * sin(declination) + cos(
        lat_rad
    ) * cos(declination) * sin(sunset_angle)
    inverse_distance = 1 + ECCENTRICITY_CORRECTION * cos(_orbit_angle(date))
    extraterrestrial_irradiation = (
        24 / math.pi * SOLAR_CONSTANT * inverse_distance * geometry_factor
    )
    return (
        OVERCAST_TRANSMITTANCE + CLEAR_SKY_GAIN * clear_fraction
    ) * extraterrestrial_irradiation
