"""Small NumPy classifiers that are trained on a bounded sample and applied on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from starmart.llm.batches import iter_text_slices

TextBatchFunction = Callable[[pa.Array], np.ndarray]

_PARAMETER_NAMES = ("inner", "inner_bias", "outer", "outer_bias")

_BATCH_SIZE = 128
_LEARNING_RATE = 0.005

# L1 regularization makes the network ignore the many features that are only noise.
_L1_PENALTY = 0.001


def _apply_in_slices(func: TextBatchFunction, texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [func(texts[text_slice]) for text_slice in iter_text_slices(texts)],
        dtype=np.float64,
    )


def apply_text_scorer(scorer: TextBatchFunction, text: Column) -> Column:
    """Apply `scorer`, which returns one score per text, as an Arrow UDF."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(_apply_in_slices(scorer, texts))

    return score_texts(text)


def collect_features(
    examples: DataFrame, featurizer: TextBatchFunction, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and labels of a bounded set of examples, ordered by `doc_id`."""

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * n_features
        return pa.ListArray.from_arrays(
            offsets, _apply_in_slices(featurizer, texts).ravel()
        )

    table = examples.select(
        "doc_id", "label", featurize("text").alias("features")
    ).toArrow()
    table = table.sort_by("doc_id")
    values = table["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(-1, n_features), table["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights by Newton's method, with a unit normal prior at `prior`."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = ((weights - prior) ** 2).sum() / 2
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    weights = prior
    for _ in range(50):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - targets)) + weights - prior
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        if np.abs(step).max() < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


@dataclass(frozen=True)
class TwoLayerNetwork:
    """A binary classifier with standardized inputs, a ReLU hidden layer and temperature scaling."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray]
    temperature: float = 1.0

    def parts(self) -> dict[str, np.ndarray | float]:
        """Return the network's state as a dict that `of` can restore."""
        scaling = {
            "centre": self.centre,
            "scale": self.scale,
            "temperature": self.temperature,
        }
        return scaling | dict(zip(_PARAMETER_NAMES, self.parameters))

    @classmethod
    def of(cls, state: Mapping[str, np.ndarray]) -> TwoLayerNetwork:
        parameters = [state[name] for name in _PARAMETER_NAMES]
        return cls(
            state["centre"], state["scale"], parameters, float(state["temperature"])
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._forward(features)[-1] / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.parameters
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _slopes(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of `parameters`."""
        inputs, hidden, logits = self._forward(features)
        logit_grad = (sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(logit_grad, self.parameters[2]) * (hidden > 0)
        return [
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(),
        ]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_hidden: int = 32,
        n_steps: int = 2000,
        seed: int = 0,
    ) -> TwoLayerNetwork:
        """Train on five sixths of the rows and calibrate the temperature on the held-out rest.

        If there are no rows, the network always predicts 0.5.
        """
        rng = np.random.default_rng(seed)
        n_rows, n_features = features.shape
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, n_hidden))
        parameters = [
            hidden_weights,
            np.zeros(n_hidden),
            np.zeros(n_hidden),
            np.zeros(1),
        ]
        if not n_rows:
            return cls(np.zeros(n_features), np.ones(n_features), parameters)

        calibration_idx, train_idx = np.split(rng.permutation(n_rows), [n_rows // 6])
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, parameters)
        batches = (rng.choice(train_idx, _BATCH_SIZE) for _ in range(n_steps))
        _optimize_with_adam(
            parameters,
            (network._slopes(features[b], labels[b]) for b in batches),
            n_steps,
        )

        logits = network._forward(features[calibration_idx])[-1]
        return replace(
            network, temperature=fit_temperature(logits, labels[calibration_idx])
        )


def _optimize_with_adam(
    parameters: list[np.ndarray], gradients: Iterable[list], n_steps: int
) -> None:
    """Update `parameters` in place using Adam (Kingma and Ba, 2015).

    Applies an L1 penalty and decays the learning rate linearly to 0.
    """
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step, grads in enumerate(gradients, start=1):
        step_size = (
            _LEARNING_RATE
            * (1 - step / n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(parameters, grads, first_moments, second_moments):
            grad = grad + _L1_PENALTY * np.sign(param)
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that maximizes the likelihood of `labels` (Guo et al., ICML 2017).

    A weak prior keeps the temperature near 1 for small samples.
    """
    temperatures = np.geomspace(1 / 16, 16, 257)
    scaled = logits / temperatures[:, None]
    losses = (np.logaddexp(0, scaled) - labels * scaled).sum(axis=1) + np.log(
        temperatures
    ) ** 2
    return float(temperatures[losses.argmin()])
