"""Plant sensor definitions and the subsets used by each job."""

PLANT_KEY = ("plant_id",)

# Measurements in the three record streams: pumps (p, %), temperatures (t, Celsius), flows (f, l/min),
# radiation (W/m^2), the chiller request and the sunshine flag.
CONTROLLER_FLOATS = (
    "psop",
    "psos",
    "pc_1",
    "tsos",
    "tou",
    "tsh0",
    "tsh1",
    "tsh2",
    "tsh3",
    "tsc0",
    "tsc1",
    "tsoc_1",
    "tsoc_2",
    "tsopo",
    "tsopi",
    "tco_1",
    "tci_1",
)
CONTROLLER_SENSORS = (*CONTROLLER_FLOATS, "cch_1")
CONTROLLER_TEMPERATURES = tuple(
    name for name in CONTROLLER_FLOATS if name.startswith("t")
)
RADIATION_FLOATS = ("total_radiation", "diffuse_radiation")
RADIATION_SENSORS = (*RADIATION_FLOATS, "sunshine_presence")
FLOW_SENSORS = ("tvfs_sos", "fvfs_sos", "tvfs_c_1", "fvfs_c_1", "tvfs_sop", "fvfs_sop")

# The order of these entries breaks timestamp ties between records from different streams.
SOURCE_SENSORS = {
    "controller": CONTROLLER_SENSORS,
    "radiation": RADIATION_SENSORS,
    "flow": FLOW_SENSORS,
}
SOURCES = tuple(SOURCE_SENSORS)
SOURCE_FLOATS = {
    "controller": CONTROLLER_FLOATS,
    "radiation": RADIATION_FLOATS,
    "flow": FLOW_SENSORS,
}
TEMPERATURES = tuple(
    name for name in (*CONTROLLER_FLOATS, *FLOW_SENSORS) if name.startswith("t")
)
# Valid range for any plant temperature, in degrees Celsius. Fault codes fall outside it.
PLAUSIBLE_TEMPERATURE_RANGE = (-50, 200)

# Field name and Avro type of each sensor in logged messages.
MESSAGE_FIELDS = {
    "controller": {name.upper(): "float" for name in CONTROLLER_FLOATS}
    | {"CCH_1": "boolean"},
    "radiation": {name: "float" for name in RADIATION_FLOATS}
    | {"sunshine_presence": "boolean"},
    "flow": {name.upper(): "float" for name in FLOW_SENSORS},
}

# Maps each input name of the machine-state model to its record column.
MODEL_SENSORS = {
    "psop": "psop",
    "psos": "psos",
    "tsos": "tsos",
    "tsh0": "tsh0",
    "tsh1": "tsh1",
    "tsh2": "tsh2",
    "tsh3": "tsh3",
    "tou": "tou",
    "glob": "total_radiation",
    "fvfs_sop": "fvfs_sop",
    "fvfs_sos": "fvfs_sos",
}

# Column suffixes for the two halves of a packed window.
NEWER, OLDER = "t1", "t2"
MODEL_SERIES = tuple(
    f"{sensor}_{half}" for half in (NEWER, OLDER) for sensor in MODEL_SENSORS
)

# Sensors included in the window statistics.
STATISTICS_SENSORS = (
    "psop",
    "psos",
    "tsoc_1",
    "tsoc_2",
    "tsopo",
    "tsopi",
    "tsos",
    "tsh0",
    "tsh1",
    "tsh2",
    "tsh3",
    "tou",
    *RADIATION_FLOATS,
    *FLOW_SENSORS,
)
