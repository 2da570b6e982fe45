"""Physical formulas for solar and wind potential."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, when

from gustlake.functions.numeric import finite_or_null, unit_scale

# Constants for dry air as a slightly compressible gas. Units: kg/mol, J/(mol K), K and K/Pa.
MOLAR_MASS = 0.0289644
GAS_CONSTANT = 8.314462618
ZERO_CELSIUS = 273.15
COMPRESSIBILITY = 1e-7

# Fraction of wind power captured by the rotor, and fraction of rotor power delivered to the grid.
POWER_COEFFICIENT = 0.4
DRIVETRAIN_EFFICIENCY = 0.9

# Reference air density for power curves (kg/m^3), wind measurement height at weather stations (m),
# and the wind shear exponent for open terrain.
STANDARD_DENSITY = 1.225
REFERENCE_HEIGHT = 10.0
WIND_SHEAR = 1 / 7


def clear_sky_fraction(clouds_pct: Column) -> Column:
    return 1.0 - clouds_pct / 100.0


def air_density(pressure_hpa: Column, temp_celsius: Column) -> Column:
    """Return air density in kg/m^3, or null if an input is null or a divisor is zero."""
    pressure_pa = pressure_hpa * 100.0
    temp_kelvin = temp_celsius + ZERO_CELSIUS
    real_gas_factor = 1.0 - try_divide(COMPRESSIBILITY * pressure_pa, temp_kelvin)
    return try_divide(
        MOLAR_MASS * pressure_pa, GAS_CONSTANT * temp_kelvin * real_gas_factor
    )


def usable_wind_power(density: Column, speed: Column) -> Column:
    """Return usable wind power in watts per square metre of rotor area.

    The result is 0 if there is no wind, and null if there is wind but the density is unknown.
    """
    available_power = 0.5 * density * (speed * speed * speed)
    usable_power = available_power * POWER_COEFFICIENT * DRIVETRAIN_EFFICIENCY
    return when(speed > 0, finite_or_null(usable_power)).otherwise(0.0)


@dataclass(frozen=True)
class Turbine:
    """Wind turbine model with typical onshore defaults. Heights are in metres, speeds in m/s."""

    rated_mw: float = 3.0
    hub_height: float = 100.0
    cut_in_speed: float = 3.0
    rated_speed: float = 12.0
    cut_out_speed: float = 25.0

    def __post_init__(self) -> None:
        if not 0 <= self.cut_in_speed < self.rated_speed <= self.cut_out_speed:
            raise ValueError("the cut-in, rated and cut-out speeds must ascend")

    def hub_speed(self, measured_speed: Column) -> Column:
        return measured_speed * (self.hub_height / REFERENCE_HEIGHT) ** WIND_SHEAR

    def load(self, hub_speed: Column, density: Column) -> Column:
        """Return output as a fraction of rated power.

        Output scales with wind power up to the rated power and drops to 0 at the cut-out speed.
        """
        adjusted_speed_cubed = (
            density / STANDARD_DENSITY * hub_speed * hub_speed * hub_speed
        )
        load_factor = unit_scale(
            adjusted_speed_cubed, lit(self.cut_in_speed**3), lit(self.rated_speed**3)
        )
        return when(hub_speed < self.cut_out_speed, load_factor).otherwise(0.0)
