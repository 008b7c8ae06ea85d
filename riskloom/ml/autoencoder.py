"""An autoencoder trained on normal payments, so that high reconstruction error indicates an anomaly.

Training uses federated averaging (McMahan et al., 2017). In each epoch, every shard trains from the same initial
weights in its own task, and the results are averaged on the cluster. Rows are sharded by a hash of their id and
every shard runs the same number of steps, so the model does not depend on the cluster configuration.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, log1p, signum

from riskloom.functions import draws
from riskloom.functions.vectors import sum_vectors, to_list_array, to_matrix
from riskloom.operators.scaling import mean_and_scale
from riskloom.plans.skew import get_shuffle_partitions
from riskloom.policy import DEFAULT_SEED
from riskloom.schema import COMPONENTS, PAYMENT_FEATURES
from riskloom.workspace import cached

HIDDEN_LAYERS = (20, 10, 20)

_INPUT_DIM = len(PAYMENT_FEATURES)
_BATCH_SIZE = 128
_STEPS = 200
_LEARNING_RATE = 0.005


@dataclass(frozen=True)
class Autoencoder:
    """Model state: input scaling, layer sizes, and all weights and biases as one flat vector."""

    mean: np.ndarray
    scale: np.ndarray
    sizes: tuple[int, ...]
    parameters: np.ndarray

    def reconstruction_error(self) -> Column:
        """Return the mean squared error over a row's standardised non-null features, or null if all are null."""

        @arrow_udf("double")
        def error(vectors: pa.Array) -> pa.Array:
            inputs, observed = self.standardise(vectors)
            squared_error = (
                observed * (self.activations(inputs)[-1] - inputs) ** 2
            ).sum(axis=1)
            return pa.array(
                squared_error / np.maximum(observed.sum(axis=1), 1),
                mask=~observed.any(axis=1),
            )

        return error(_input_vector())

    def standardise(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the scaled inputs, with missing values mean-imputed, and a mask of the observed values."""
        scaled = (to_matrix(vectors, _INPUT_DIM) - self.mean) / self.scale
        observed = ~np.isnan(scaled)
        return np.where(observed, scaled, 0), observed

    def layers(self) -> list[np.ndarray]:
        """Return a view of the parameters as one matrix per layer, with the bias in the last row."""
        shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(self.sizes)]
        layer_params = np.split(
            self.parameters, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return [
            params.reshape(shape)
            for params, shape in zip(layer_params, shapes, strict=True)
        ]

    def activations(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the inputs, the tanh hidden activations and the linear output."""
        *hidden_layers, output_layer = self.layers()
        activations = [inputs]
        for layer in hidden_layers:
            activations.append(np.tanh(activations[-1] @ layer[:-1] + layer[-1]))
        return [*activations, activations[-1] @ output_layer[:-1] + output_layer[-1]]

    def gradient(self, inputs: np.ndarray, observed: np.ndarray) -> np.ndarray:
        """Backpropagate half the squared error of the observed inputs, averaged over the rows."""
        *activations, outputs = self.activations(inputs)
        delta = observed * (outputs - inputs) / len(inputs)
        gradients = []
        for layer, activation in zip(
            reversed(self.layers()), reversed(activations), strict=True
        ):
            gradients = [(activation.T @ delta).ravel(), delta.sum(axis=0), *gradients]
            delta = delta @ layer[:-1].T * (1 - activation**2)
        return np.concatenate(gradients)


def train_autoencoder(
    normal_df: DataFrame,
    hidden_layers: Sequence[int] = HIDDEN_LAYERS,
    epochs: int = 5,
    seed: int = DEFAULT_SEED,
) -> Autoencoder:
    """Train on all rows of `normal_df`, which must have a `row_id`. Null features are excluded from the loss."""
    vectors = normal_df.select("row_id", _input_vector().alias("vector"))
    model = _init_autoencoder(vectors, (_INPUT_DIM, *hidden_layers, _INPUT_DIM), seed)
    row_count = vectors.count()
    if row_count == 0:
        raise ValueError("There are no normal payments to train on.")

    shard_count = math.ceil(row_count / (_STEPS * _BATCH_SIZE))
    sharded_df = vectors.withColumn(
        "shard", draws.choice("shard", seed, shard_count, "row_id")
    )
    with cached(
        sharded_df.repartitionById(
            min(shard_count, get_shuffle_partitions(normal_df.sparkSession)), "shard"
        )
    ) as df:
        for epoch in range(epochs):
            weighted_df = df.groupBy("shard").applyInArrow(
                _make_shard_trainer(model, seed, epoch), "parameters array<double>"
            )
            model = replace(
                model,
                parameters=sum_vectors(weighted_df, "parameters", len(model.parameters))
                / row_count,
            )
    return model


def _input_vector() -> Column:
    """Build the feature vector from the components and the amount, which is log-scaled so outliers don't dominate."""
    return array(*COMPONENTS, signum("amount") * log1p(F.abs("amount")))


def _init_autoencoder(
    vectors: DataFrame, sizes: tuple[int, ...], seed: int
) -> Autoencoder:
    mean, scale = mean_and_scale(vectors, _INPUT_DIM)
    rng = np.random.default_rng(seed)
    layers = [
        rng.normal(0, fan_in**-0.5, (fan_in + 1) * fan_out)
        for fan_in, fan_out in pairwise(sizes)
    ]
    return Autoencoder(mean, scale, sizes, np.concatenate(layers))


def _make_shard_trainer(
    initial_model: Autoencoder, seed: int, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that runs Adam over a whole shard and returns the parameters weighted by its row count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        model = replace(initial_model, parameters=initial_model.parameters.copy())
        inputs, observed = model.standardise(shard.sort_by("row_id")["vector"])
        batch_size = max(_BATCH_SIZE, math.ceil(len(inputs) / _STEPS))
        batches = np.resize(
            np.random.default_rng([seed, epoch]).permutation(len(inputs)),
            (_STEPS, batch_size),
        )
        moment1 = moment2 = 0
        for step, batch in enumerate(batches, start=1):
            gradient = model.gradient(inputs[batch], observed[batch])
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.999 * moment2 + 0.001 * gradient**2
            direction = (
                moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
            )
            model.parameters[:] -= _LEARNING_RATE * direction
        return pa.table(
            {"parameters": to_list_array(len(inputs) * model.parameters[None])}
        )

    return train_shard
