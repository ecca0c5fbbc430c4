import random
from dataclasses import asdict

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, SYLLABLES, prose
from trailmark.llm.extraction import Extractor
from trailmark.llm.language import LanguageModel, fit_language_model, identify_language
from trailmark.llm.quality import Ranker
from trailmark.llm.saved import load_model, save_model
from trailmark.llm.toxicity import ToxicityModel

MODELS = [
    LanguageModel((), np.zeros((4, 0))),
    Ranker(np.array([1 / 3, -1e-300])),
    ToxicityModel(),
    ToxicityModel(("ёж", "kari"), (0.1, -0.7), -0.9, (1.0, 2.0, 3.0, 4.0)),
    Extractor({"tag:p": 0.25}, [[[0.0, 1.5], [-1.5, 0.0]]]),
]


@pytest.mark.parametrize("model", MODELS)
def test_model_round_trips_exactly(spark, tmp_path, model):
    save_model(spark, model, f"{tmp_path}/model.json")
    loaded_fields = asdict(load_model(spark, type(model), f"{tmp_path}/model.json"))
    np.testing.assert_equal(loaded_fields, asdict(model))
    assert list(map(type, loaded_fields.values())) == list(
        map(type, asdict(model).values())
    )


def test_loaded_model_predictions_match_fitted_model(spark, tmp_path):
    rng = random.Random(0)
    languages = [*SYLLABLES] * 10
    docs_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, prose(rng, 30, lang), lang) for doc_id, lang in enumerate(languages)],
    )
    fitted_model = fit_language_model(docs_df)
    save_model(spark, fitted_model, f"{tmp_path}/model.json")
    loaded_model = load_model(spark, LanguageModel, f"{tmp_path}/model.json")
    assert_same_rows(
        identify_language(docs_df, loaded_model),
        identify_language(docs_df, fitted_model).collect(),
    )


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    save_model(spark, ToxicityModel(), f"{tmp_path}/model.json")
    with pytest.raises(Exception, match="already exists"):
        save_model(spark, Ranker(np.zeros(1)), f"{tmp_path}/model.json")
    with pytest.raises(ValueError, match="holds a ToxicityModel"):
        load_model(spark, Ranker, f"{tmp_path}/model.json")
