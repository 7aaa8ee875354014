"""Thermal power expressions for a plant's solar and HVAC circuits."""

from dataclasses import dataclass

from heliolake.functions.numbers import finite_or_null


def thermal_power(
    flow: str, outlet: str, inlet: str, heat_capacity: float, density: float
) -> str:
    """Compute signed power in kW from l/min, degrees C, kJ/(kg*K) and kg/l; null unless all are finite."""
    mass_flow = f"double({flow}) * {density!r}D / 60"
    return finite_or_null(
        f"{mass_flow} * {heat_capacity!r}D * (double({outlet}) - double({inlet}))"
    )


@dataclass(frozen=True)
class Circuit:
    """Sensor columns and fluid properties of a circuit."""

    name: str
    flow: str
    outlet: str
    inlet: str
    pumps: tuple[str, ...]
    heat_capacity: float
    density: float

    @property
    def controller_sensors(self) -> tuple[str, ...]:
        """Sensors reported by the controller. Flow comes from a separate meter."""
        return (*self.pumps, self.outlet, self.inlet)

    @property
    def active(self) -> str:
        """Predicate that is false only when every pump reads 0. Null readings count as active."""
        return "NOT (" + " AND ".join(f"{pump} <=> 0" for pump in self.pumps) + ")"

    @property
    def power(self) -> str:
        """Signed thermal power in kW, regardless of pump state."""
        return thermal_power(
            self.flow, self.outlet, self.inlet, self.heat_capacity, self.density
        )

    @property
    def active_power(self) -> str:
        """Signed thermal power in kW; null while the circuit is inactive."""
        return f"if({self.active}, {self.power}, null)"


# The solar circuit uses a glycol mix; the HVAC circuit uses water.
SOLAR = Circuit("solar", "fvfs_sop", "tsopo", "tsopi", ("psop", "psos"), 3.680, 1.033)
HVAC = Circuit("hvac", "fvfs_c_1", "tco_1", "tci_1", ("pc_1",), 4.182, 1.0)
CIRCUITS = (SOLAR, HVAC)
