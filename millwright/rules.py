"""The plant's allowed values, limits and nominal rates: the single source of truth for all operators."""

from typing import NamedTuple

# Allowed values in the three event feeds.
STATUSES = (
    "idle",
    "warmup",
    "running",
    "setup",
    "planned_downtime",
    "unplanned_downtime",
    "maintenance",
    "cooldown",
)
MAINTENANCE_WIRE_STATUS = "maintance"
EVENT_TYPES = ("status_change", "cycle_complete", "alert")
RESULTS = ("ok", "nok")
DEFECT_TYPES = ("dimensional", "surface", "material", "assembly")
SEVERITY_RANGE = (1, 5)
SENSORS = ("temperature", "vibration", "speed_rpm", "pressure", "power_consumption")

# Valid next statuses for each status.
LEGAL_TRANSITIONS = {
    "idle": ("warmup", "maintenance"),
    "warmup": ("running", "unplanned_downtime"),
    "running": (
        "setup",
        "planned_downtime",
        "unplanned_downtime",
        "maintenance",
        "cooldown",
    ),
    "setup": ("running", "unplanned_downtime"),
    "planned_downtime": ("warmup",),
    "unplanned_downtime": ("maintenance", "warmup"),
    "maintenance": ("warmup",),
    "cooldown": ("idle",),
}

# Automatic transitions that occur once a status's duration has elapsed.
TIMED_TRANSITIONS = {
    "idle": "warmup",
    "warmup": "running",
    "setup": "running",
    "planned_downtime": "warmup",
    "maintenance": "warmup",
    "cooldown": "idle",
}

# Standard reason messages, keyed by (previous status, new status).
TRANSITION_REASONS = {
    ("idle", "warmup"): "Starting production shift",
    ("warmup", "running"): "Machine ready for production",
    ("running", "setup"): "Tool change required",
    ("running", "planned_downtime"): "Scheduled break",
    ("running", "unplanned_downtime"): "Unexpected failure",
    ("running", "maintenance"): "Preventive maintenance",
    ("running", "cooldown"): "End of shift",
    ("setup", "running"): "Setup completed",
    ("planned_downtime", "warmup"): "Resuming production",
    ("unplanned_downtime", "maintenance"): "Repair needed",
    ("unplanned_downtime", "warmup"): "Issue resolved",
    ("maintenance", "warmup"): "Maintenance completed",
    ("cooldown", "idle"): "Machine stopped",
}

# Minimum and maximum expected dwell time per status, in seconds. Idle time is unbounded.
DWELL_SECONDS = {
    "warmup": (180, 420),
    "running": (1800, 14400),
    "setup": (300, 900),
    "planned_downtime": (1800, 3600),
    "unplanned_downtime": (600, 7200),
    "maintenance": (7200, 18000),
    "cooldown": (120, 300),
}

# Default sensor limits, used when a machine's registry entry omits them.
DEFAULT_LIMITS = {
    "max_temperature": 85.0,
    "optimal_temperature": 65.0,
    "max_vibration": 5.0,
    "optimal_vibration": 1.5,
    "max_pressure": 8.0,
    "optimal_pressure": 6.5,
}
DEFAULT_FAULT_RATE = 0.05
DEFAULT_SHIFT = "day"

# Warning thresholds: fractions of a machine's sensor limits, and the minimum inspection yield.
WARNING_SHARES = {"temperature": 0.85, "vibration": 0.80}
WARNING_YIELD = 0.90

# Nominal fractions of cycles that are inspected and that are reported as events.
INSPECTED_SHARE = 0.15
REPORTED_SHARE = 0.30

# Wear grows from 0 to 1 over the maintenance interval, raising the nominal defect and failure probabilities.
MAINTENANCE_INTERVAL_HOURS = 168
MAINTENANCE_DURATION_HOURS = 4
MAINTENANCE_WEAR_THRESHOLD = 0.95
BASE_DEFECT_PROBABILITY = 0.05
DEFECT_PROBABILITY_PER_WEAR = 0.15
BASE_FAILURE_PROBABILITY = 0.005
FAILURE_GROWTH_PER_WEAR = 3

# Nominal probabilities of other stop types per running tick with no failure, evaluated in this order.
STOP_PROBABILITIES = {"planned_downtime": 0.02, "setup": 0.05}


class Envelope(NamedTuple):
    """A normal operating range. Both bounds increase by ``per_wear`` as wear goes from 0 to 1."""

    low: float
    high: float
    per_wear: float = 0.0


# Normal operating ranges per status, in SENSORS order. Speed is a percentage of the rated speed.
ENVELOPES = {
    "idle": ((43, 47), (0.1, 0.5), (0, 0), (0, 1), (0.5, 2)),
    "warmup": ((19.5, 48), (0.7, 2.8), (0, 50), (1.8, 6), (5, 15)),
    "running": ((40, 53, 9), (2, 3, 1.25), (90, 98), (5.5, 6.5), (12, 20)),
    "setup": ((34, 38), (0.5, 2), (0, 30), (3, 3), (3, 8)),
    "planned_downtime": ((22, 27), (0, 0.2), (0, 0), (0, 1), (0.2, 1)),
    "unplanned_downtime": ((22, 27), (0, 0.2), (0, 0), (0, 1), (0.2, 1)),
    "maintenance": ((23, 27), (0, 0.1), (0, 0), (0, 0), (0, 0.5)),
    "cooldown": ((19.5, 48), (0, 2.2), (0, 30), (1.8, 6), (0, 5)),
}

# Nominal (start, end) values for each ramp, in the same order and units as ENVELOPES.
RAMPS = {
    "warmup": ((22.5, 45), (1, 2.5), (0, 50), (1.8, 6), (5, 15)),
    "cooldown": ((45, 22.5), (2.1, 0.1), (30, 0), (6, 1.8), (5, 0)),
}


class FaultEffect(NamedTuple):
    """A fault's effect: ``sensor`` is set to the ``base`` column times a factor from ``low`` to ``high``.

    If ``base`` is None, the value is offset up or down by an integer from ``low`` to ``high``.
    """

    sensor: str
    base: str | None
    low: float
    high: float


# The five sensor faults and their effects.
FAULT_EFFECTS = {
    "temperature_spike": FaultEffect("temperature", "max_temperature", 1.05, 1.25),
    "vibration_anomaly": FaultEffect("vibration", "max_vibration", 1.1, 1.5),
    "pressure_drop": FaultEffect("pressure", "optimal_pressure", 0.3, 0.6),
    "speed_fluctuation": FaultEffect("speed_rpm", None, 200, 500),
    "power_surge": FaultEffect("power_consumption", "power_consumption", 1.5, 2.5),
}
FAULT_TYPES = tuple(FAULT_EFFECTS)

# Typical fault duration, and the maximum gap between flagged readings in the same episode.
FAULT_SECONDS = (30, 180)
EPISODE_GAP_SECONDS = 120

# A broker record is late if it arrives more than this long after its event time.
ALLOWED_LATENESS_SECONDS = 600

# Default time zone for local shifts and timestamps. Jobs can override it.
PLANT_TIMEZONE = "Europe/Berlin"
