"""Conversion settings: input sources, aggregation rules and output column names."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from itertools import takewhile
from typing import Any

BASIN = ("country", "station_id")
BASIN_DAY = (*BASIN, "date")
SERIES = (*BASIN, "source")


@dataclass(frozen=True)
class Source:
    """A weather product, defined by the identifier in its file names and the variables it provides.

    Attributes:
        step_hours: Nominal cadence in hours. Cadence is still inferred per series, which is fastest when they match.
        regular: If true, assume every series has the nominal cadence and skip inference.
    """

    name: str
    variables: tuple[str, ...]
    step_hours: float = 1
    regular: bool = False

    def __post_init__(self) -> None:
        if self.step_us < 1:
            raise ValueError(f"The step of source {self.name} must be positive")

    @property
    def step_us(self) -> int:
        return timedelta(hours=self.step_hours) // timedelta(microseconds=1)

    @property
    def is_daily(self) -> bool | None:
        """Whether the cadence is daily, or None if it must be inferred from timestamps."""
        return self.step_hours == 24 if self.regular else None

    @property
    def suffix(self) -> str:
        return self.name.lower()

    @property
    def table(self) -> str:
        return f"{self.suffix}_forcing"


@dataclass(frozen=True)
class Rule:
    """An aggregation rule for one daily column: the sum, mean, max or min of a variable."""

    variable: str
    statistic: str
    output: str


# The four built-in weather products. Variable names are lowercased, with dots replaced by underscores.
ERA5 = Source(
    "ERA5",
    (
        "mtpr",
        "msdwswrf",
        "msdwlwrf",
        "msnswrf",
        "msnlwrf",
        "mper",
        "t",
        "u",
        "v",
        "q",
        "sp",
        "e",
        "rh",
        "w",
        "phi",
    ),
)
EM_EARTH = Source("EM_Earth", ("prcp", "tmean"))
RDRS = Source(
    "RDRS",
    (
        "rdrs_v2_1_a_pr0_sfc",
        "rdrs_v2_1_p_fb_sfc",
        "rdrs_v2_1_p_fi_sfc",
        "rdrs_v2_1_p_gz_sfc",
        "rdrs_v2_1_p_hr_1_5m",
        "rdrs_v2_1_p_hu_1_5m",
        "rdrs_v2_1_p_p0_sfc",
        "rdrs_v2_1_p_tt_1_5m",
        "rdrs_v2_1_p_uuc_10m",
        "rdrs_v2_1_p_uvc_10m",
        "rdrs_v2_1_p_vvc_10m",
        "e",
        "pet",
        "phi",
    ),
)
DAYMET = Source(
    "daymet", ("prcp", "tmax", "tmin", "srad", "vp", "dayl", "pet"), step_hours=24
)
SOURCES = (ERA5, EM_EARTH, RDRS, DAYMET)

# Variables that RDRS and Daymet provide in addition to their model inputs.
COORDINATES = ("latitude", "longitude")
EXTRA_VARIABLES = {RDRS.name: COORDINATES, DAYMET.name: COORDINATES}

# Optional quality flags that accompany q_obs in a discharge file.
DISCHARGE_FLAGS = (
    "q_obs_is_ice_affected",
    "q_obs_is_partial_day",
    "q_obs_is_dry_day",
    "q_obs_is_estimated_value",
)

# The only reason in the exclusion list that marks a station as unusable.
EXCLUSION_PHRASE = "No discharge values available"

# Column name templates for variables that also get a daily maximum and minimum.
EXTREME_NAME_TEMPLATES = {
    "t": "{name}_{statistic}_{source}",
    "tmean": "{name}_{statistic}",
}


@dataclass(frozen=True)
class Settings:
    """Configuration for a conversion. The defaults produce 42 weather columns and `q_obs`.

    Attributes:
        countries: Countries whose basins are converted, or None for all.
        sources: Weather products, in column order. A basin must have all of them, or exactly one.
        inputs: Variables to aggregate as daily means, from every source that provides them. Raw names from the
            files are accepted. A name listed more than once gets a source suffix.
        summed: Variables to aggregate as daily sums instead, whether or not they are in `inputs`.
        extremes: Variables that also get a daily maximum and minimum, mapped to their column name templates.
        targets: Observed variables to join to the weather data.
        floor_targets: Join observations by calendar day. Otherwise only midnight timestamps match.
        strict: Fail before writing any output if a basin fails validation, instead of quarantining it.
        trial: Write to `{country}_testing` directories, separate from production output.
        forcing_folder: Directory containing the weather files, relative to the basin directory.
        target_folder: Directory containing the discharge file, relative to the basin directory.
        further_variables: Known variables beyond those each source declares, keyed by source name.
    """

    countries: tuple[str, ...] | None = ("USA", "CAN")
    sources: tuple[Source, ...] = SOURCES
    inputs: tuple[str, ...] = tuple(
        variable for source in SOURCES for variable in source.variables
    )
    summed: tuple[str, ...] = ("prcp", "mtpr")
    extremes: Mapping[str, str] = field(default_factory=EXTREME_NAME_TEMPLATES.copy)
    targets: tuple[str, ...] = ("q_obs",)
    floor_targets: bool = False
    strict: bool = False
    trial: bool = False
    forcing_folder: str = "forcing/lumped"
    target_folder: str = "observations"
    further_variables: Mapping[str, tuple[str, ...]] = field(
        default_factory=EXTRA_VARIABLES.copy
    )

    def __post_init__(self) -> None:
        if not self.sources:
            raise ValueError("At least one weather source is needed")
        declared = {
            variable for source in self.sources for variable in source.variables
        }
        for attr in ("inputs", "summed"):
            normalized = (
                name if name in declared else name.lower().replace(".", "_")
                for name in getattr(self, attr)
            )
            object.__setattr__(self, attr, tuple(normalized))
        name_counts = Counter(
            name.lower() for name in (*BASIN_DAY, *self.value_columns)
        )
        duplicates = sorted(name for name, count in name_counts.items() if count > 1)
        if duplicates:
            raise ValueError(
                f"Columns {duplicates} would be written twice; list them once per source in inputs"
            )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON or YAML.

        Each source is a built-in name, or a mapping with `name` and other `Source` fields. A mapping without
        `variables` overrides fields of a built-in source.
        """
        built_in = {source.name: source for source in SOURCES}

        def parse_source(spec: str | Mapping[str, Any]) -> Source:
            fields = {"name": spec} if isinstance(spec, str) else spec
            if "variables" in fields:
                return Source(**{**fields, "variables": tuple(fields["variables"])})
            if fields.get("name") not in built_in:
                raise ValueError(
                    f"Source {fields.get('name')!r} is not among the built-in {list(built_in)}"
                )
            return replace(built_in[fields["name"]], **fields)

        kwargs = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in config.items()
        }
        if "sources" in kwargs:
            kwargs["sources"] = tuple(map(parse_source, kwargs["sources"]))
        return cls(**kwargs)

    @property
    def source_names(self) -> list[str]:
        return [source.name for source in self.sources]

    @property
    def output_label(self) -> str:
        """The suffix after the country code in an output directory name."""
        return "testing" if self.trial else f"{len(self.sources)}sources"

    @property
    def value_columns(self) -> list[str]:
        """The weather and target columns of a training table, in output order."""
        return [
            *(rule.output for source in self.sources for rule in self.rules(source)),
            *self.targets,
        ]

    @property
    def sought_variables(self) -> list[str]:
        """Inputs not covered by the sources' known variables, which must be discovered from the data."""
        known_counts = Counter(
            variable for source in self.sources for variable in self.variables(source)
        )
        return list(Counter(self.inputs) - known_counts)

    def variables(self, source: Source) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(
                [*source.variables, *self.further_variables.get(source.name, ())]
            )
        )

    def used_variables(self, source: Source) -> list[str]:
        """Return the source's variables that are used by at least one aggregation rule."""
        return list(dict.fromkeys(rule.variable for rule in self.rules(source)))

    def with_variables_of(
        self, variables_by_source: Mapping[str, Collection[str]]
    ) -> Settings:
        """Return a copy with any `sought_variables` found in each source's data added to `further_variables`."""
        extras = dict(self.further_variables)
        for name, variables in variables_by_source.items():
            extras[name] = (
                *extras.get(name, ()),
                *sorted(set(self.sought_variables) & set(variables)),
            )
        return replace(self, further_variables=extras)

    def output_name(self, variable: str, source: Source) -> str:
        return (
            f"{variable}_{source.suffix}"
            if self.inputs.count(variable) > 1
            else variable
        )

    def rules(self, source: Source, *variables: str) -> list[Rule]:
        """Build a source's daily aggregation rules for the given variables, or all of its variables by default."""
        rules = []
        for variable in variables or sorted(
            self.variables(source), key=lambda name: self._place(name, source)
        ):
            name = self.output_name(variable, source)
            if variable in self.summed:
                rules.append(Rule(variable, "sum", name))
            elif variable in self.inputs:
                rules.append(Rule(variable, "mean", name))
            if template := self.extremes.get(variable):
                for statistic in ("max", "min"):
                    output = template.format(
                        name=name, statistic=statistic, source=source.suffix
                    )
                    rules.append(Rule(variable, statistic, output))
        return rules

    def without_weather_columns(self) -> Settings:
        """Return a copy with no weather columns, which yields the same basins and dates at much lower cost."""
        return replace(self, inputs=(), summed=(), extremes={})

    def _place(self, variable: str, source: Source) -> int:
        """Return the variable's index in `inputs`, or -1. The nth occurrence maps to the nth source providing it."""
        indices = [
            index for index, name in enumerate(self.inputs) if name == variable
        ] or [-1]
        prior_sources = takewhile(lambda other: other != source, self.sources)
        return indices[
            min(
                sum(variable in self.variables(other) for other in prior_sources),
                len(indices) - 1,
            )
        ]


DEFAULTS = Settings()
