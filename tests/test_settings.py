import pytest

from basinflow.settings import DAYMET, DEFAULTS, EM_EARTH, ERA5, Rule, Settings, Source


def test_defaults_have_42_weather_columns_and_target():
    assert len(DEFAULTS.value_columns) == 43
    assert DEFAULTS.value_columns[-2:] == ["pet_daymet", "q_obs"]


def test_sum_overrides_mean_and_applies_to_variables_not_in_inputs():
    settings = Settings(
        sources=(EM_EARTH,), inputs=("tmean",), summed=("prcp", "tmean"), extremes={}
    )
    assert settings.rules(EM_EARTH) == [
        Rule("prcp", "sum", "prcp"),
        Rule("tmean", "sum", "tmean"),
    ]


def test_min_max_columns_are_included_for_variables_not_in_inputs():
    settings = Settings(sources=(ERA5, EM_EARTH), inputs=(), summed=())
    assert settings.value_columns == [
        "t_max_era5",
        "t_min_era5",
        "tmean_max",
        "tmean_min",
        "q_obs",
    ]


def test_source_suffix_depends_on_duplicate_inputs_not_column_collisions():
    assert "e_era5" in Settings(sources=(ERA5,)).value_columns
    assert "e" in Settings(sources=(ERA5,), inputs=ERA5.variables).value_columns


def test_undeclared_column_collision_raises():
    with pytest.raises(ValueError, match="prcp"):
        Settings(sources=(EM_EARTH, DAYMET), inputs=("prcp",))


def test_output_label_reflects_source_count_or_trial_mode():
    labels = [
        settings.output_label
        for settings in (DEFAULTS, Settings(sources=(ERA5,)), Settings(trial=True))
    ]
    assert labels == ["4sources", "1sources", "testing"]


def test_from_mapping_parses_plain_values():
    config = {
        "countries": ["MEX"],
        "sources": ["daymet", {"name": "Own", "variables": ["x"]}],
        "inputs": ["x"],
    }
    expected = Settings(
        countries=("MEX",), sources=(DAYMET, Source("Own", ("x",))), inputs=("x",)
    )
    assert Settings.from_mapping(config) == expected


def test_raw_input_names_are_normalized_and_keep_their_order():
    settings = Settings.from_mapping(
        {"sources": ["RDRS"], "inputs": ["RDRS_v2.1_P_TT_1.5m", "latitude", "pet"]}
    )
    assert settings.value_columns == ["rdrs_v2_1_p_tt_1_5m", "latitude", "pet", "q_obs"]


def test_undeclared_variable_resolves_to_sources_that_contain_it():
    settings = Settings(
        sources=(ERA5, DAYMET), inputs=("SWE", "tmax", "absent"), summed=(), extremes={}
    )
    assert (settings.sought_variables, DEFAULTS.sought_variables) == (
        ["swe", "absent"],
        [],
    )
    assert settings.with_variables_of({"daymet": ["swe", "other"]}).value_columns == [
        "swe",
        "tmax",
        "q_obs",
    ]


def test_source_can_declare_its_cadence():
    custom_source = {
        "name": "Own",
        "variables": ["x"],
        "step_hours": 3,
        "regular": True,
    }
    settings = Settings.from_mapping(
        {"sources": ["ERA5", {"name": "daymet", "regular": True}, custom_source]}
    )
    assert [source.is_daily for source in settings.sources] == [None, True, False]
    assert settings.sources[1].variables == DAYMET.variables
    with pytest.raises(ValueError, match="built-in"):
        Settings.from_mapping({"sources": [{"name": "Other", "regular": True}]})
