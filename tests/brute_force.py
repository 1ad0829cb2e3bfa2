"""The forecasters and their inputs, worked out one customer and one step at a time."""

import hashlib
import math
from collections import defaultdict

import numpy as np

from panelcast.spec import DEFAULT_SPEC as SPEC
from panelcast.spec import NEW, NON_ACTIVE
from tests.helpers import read_rows

LOOKBACKS = {"cnn_6": 6, "cnn_3": 3}


def md5(*parts):
    return hashlib.md5(":".join(map(str, parts)).encode()).hexdigest()


def sigmoid(x):
    return np.exp(-np.logaddexp(0, -x))


def softmax(scores):
    weights = np.exp(np.array(scores) - max(scores))
    return weights / weights.sum()


def lstm(weights, layer, inputs):
    w_ih, w_hh, b_ih, b_hh = (
        weights[f"lstm{layer}_{n}"] for n in ("w_ih", "w_hh", "b_ih", "b_hh")
    )
    hidden = cell = np.zeros(w_hh.shape[1])
    states = []
    for x in inputs:
        i, f, g, o = (w_ih @ x + b_ih + w_hh @ hidden + b_hh).reshape(4, -1)
        cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
        hidden = sigmoid(o) * np.tanh(cell)
        states.append(hidden)
    return states


def embed(weights, codes):
    vector = []
    for name, code in zip(SPEC.categories, codes):
        row = weights[f"emb_{name}"][code]
        length = math.hypot(*row)
        limit = math.sqrt(len(row))
        vector += list(row * limit / length if length > limit else row)
    return [x * math.tanh(math.log(1 + math.exp(x))) for x in vector]


def net_output(weights, cat_seq, num_seq, lookback=12):
    """One customer's outputs; the kind of network is read from the parameters that it has."""

    def linear(name, x):
        return weights[f"{name}_w"] @ x + weights[f"{name}_b"]

    cat_seq, steps = cat_seq[-lookback:], np.array(num_seq[-lookback:])
    values = steps[:, 0]
    if "conv_w" in weights:
        _, kernel, width = weights["conv_w"].shape
        windows = [
            steps[t : t + kernel, -width:] for t in range(len(steps) - kernel + 1)
        ]
        sums = [
            (weights["conv_w"] * window).sum((1, 2)) + weights["conv_b"]
            for window in windows
        ]
        steps, cat_seq = np.maximum(sums, 0), cat_seq[kernel - 1 :]
    states = lstm(
        weights, 0, [np.append(x, embed(weights, c)) for x, c in zip(steps, cat_seq)]
    )
    if "lstm1_w_ih" in weights:
        states = lstm(weights, 1, states)
    last = summary = states[-1]
    if "att_q_w" in weights:
        heads = []
        for part in np.split(np.arange(len(last)), 3):
            query = linear("att_q", last)[part]
            scores = [
                query @ linear("att_k", h)[part] / math.sqrt(len(part)) for h in states
            ]
            heads.append(softmax(scores) @ [linear("att_v", h)[part] for h in states])
        summary = np.append(linear("att_o", np.concatenate(heads)), last)
    elif weights["head_w"].shape[1] > len(last):
        summary = np.append(
            softmax([h @ last / math.sqrt(len(h)) for h in states]) @ states, last
        )
    output = linear("head", summary)
    if "highway_w" in weights:
        output = output + linear("highway", values[-3:])
    return np.where(output < -0.6, output * -0.001, output)


class StoredModels:
    """The stored codes, ranges and weights of a folder of tables."""

    def __init__(self, data_dir):
        self.codes = defaultdict(dict)
        self.weights = defaultdict(dict)
        for row in read_rows(data_dir, "model_codes"):
            self.codes[row["feature"]][row["category"]] = row["code"]
        for row in read_rows(data_dir, "model_weights"):
            array = np.reshape(row["weights"], row["dims"])
            self.weights[row["model_name"]][row["param_name"]] = array
        rows = read_rows(data_dir, "model_ranges")
        self.ranges = {
            row["feature"]: (row["min_value"], row["max_value"]) for row in rows
        }
        self.low, self.high = np.transpose(
            [self.ranges[name] for name in SPEC.label_features]
        )

    def _scaled(self, name, x):
        low, high = self.ranges.get(name, (0, 0))
        return (
            0.0
            if x is None or math.isnan(x) or low == high
            else (x - low) / (high - low)
        )

    def _coded(self, row):
        return [
            self.codes[n].get(row.get(n), len(self.codes[n])) for n in SPEC.categories
        ]

    def inputs(self, rows):
        """The padded codes and numerics of one customer's rows, given in time order."""
        missing = 12 - len(rows)
        codes = [self._coded(row) for row in rows]
        if missing and rows[0][SPEC.state] != NEW:
            idle = self._coded(rows[0] | {SPEC.state: NON_ACTIVE})
            codes = [idle, *codes[1:], *[idle] * missing]
        else:
            codes = [self._coded({})] * missing + codes
        numerics = [
            [self._scaled(name, row[name]) for name in SPEC.numerics] for row in rows
        ]
        return np.array(codes), np.array([[0.0] * 105] * missing + numerics)

    def output(self, model, cat_seq, num_seq):
        return net_output(
            self.weights[model], cat_seq, num_seq, LOOKBACKS.get(model, 12)
        )

    def money(self, output):
        return np.maximum(output, 0) * (self.high - self.low) + self.low

    def scaled_labels(self, labels):
        return (np.array(labels) - self.low) / (self.high - self.low)


def distinct_histories(snapshots, dates=None):
    """Each customer's distinct rows in time order, on the given dates or on all."""
    histories = defaultdict(dict)
    for row in snapshots:
        if row["entity_id"] is not None and row["snapshot_time"] is not None:
            if dates is None or row["snapshot_time"].date() in dates:
                histories[row["entity_id"]][
                    row["snapshot_time"], row["loaded_at"]
                ] = row
    return {
        entity: [rows[key] for key in sorted(rows)]
        for entity, rows in histories.items()
    }


def scorable_inputs(data_dir, stored, calendar=SPEC.history):
    histories = distinct_histories(read_rows(data_dir, "snapshots"), calendar.dates)
    return {
        entity: stored.inputs(rows)
        for entity, rows in histories.items()
        if len(rows) <= 12
    }


def replaced(inputs, feature, series):
    """A customer's codes and numerics with one feature set to ``series``."""
    codes, numerics = (array.copy() for array in inputs)
    if feature in SPEC.categories:
        codes[:, SPEC.categories.index(feature)] = series
    else:
        numerics[:, SPEC.numerics.index(feature)] = series
    return codes, numerics
