"""Training and applying the LSTM power forecaster with Spark.

Training is data parallel: sequences are split into shards by a seeded hash
of their index; every epoch the driver broadcasts the weights and optimiser
state, each shard trains one local pass on an executor, and the executors
average the results weighted by shard size (McMahan et al., 2017), a slice of
the weights at a time.  Only the averages and one-row losses reach the driver,
however many shards there are.  With keys, every key trains its own model in
the same jobs.

A model is a table of one row per key: the flat weights plus the scaler
(min and max watts) fitted on that key's series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import lstm

KEY_COL = "series_key"
SHARD_ROWS = 4096
SLICE = 4096  # weights that one task averages at once
SPREAD = 512  # least number of partitions that keyed series are dealt over


def series_key(keys: Sequence[str]):
    """A text id of the key values (``{}`` for the fleet-wide series)."""
    if not keys:
        return F.lit("{}")
    return F.to_json(F.struct(*[F.col(k) for k in keys]), {"ignoreNullFields": "false"})


@dataclass
class TrainConfig:
    hidden: int = 64
    epochs: int = 20
    batch: int = 128
    patience: int = 3
    seed: int = 42


@dataclass
class _KeyState:
    params: np.ndarray
    adam: lstm.AdamState
    best: np.ndarray
    best_loss: float = float("inf")
    waited: int = 0
    epochs_run: int = 0
    done: bool = False
    history: list = field(default_factory=list)


def _groups(batches):
    """The (key, shard) groups of one partition, each as one pandas frame."""
    frames = [b for b in batches if not b.empty]
    if not frames:
        return
    whole = pd.concat(frames, ignore_index=True)
    for (key, sh), pdf in whole.groupby([KEY_COL, "_shard"], sort=True):
        yield (key, int(sh)), pdf


def _to_arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    if pdf.empty:
        return np.zeros((0, 0)), np.zeros(0)
    x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
    y = pdf["label"].to_numpy(dtype=np.float64)
    return x, y


def _sliced(key: str, shard: int, n: int, params: np.ndarray, state: lstm.AdamState) -> pd.DataFrame:
    """What a shard of ``n`` sequences learned: its weights and optimiser state in slices."""
    whole = np.concatenate([params, state.m, state.v])
    slices = [whole[at:at + SLICE].tobytes() for at in range(0, len(whole), SLICE)]
    return pd.DataFrame({KEY_COL: key, "slice": range(len(slices)), "shard": shard, "n": n, "t": state.t, "weights": slices})


def _average(rows: pd.DataFrame) -> pd.DataFrame:
    """The mean of one slice over all shards, weighted by their sequences and added in the order of the shards."""
    rows = rows.sort_values("shard")
    share = rows["n"].to_numpy(dtype=np.float64)
    mean = sum(w * np.frombuffer(b, dtype=np.float64) for w, b in zip(share / share.sum(), rows["weights"]))
    return rows[[KEY_COL, "slice"]].head(1).assign(t=rows["t"].max(), weights=mean.tobytes())


def fit_forecaster(spark: SparkSession, seqs: DataFrame, config: TrainConfig = TrainConfig(),
                   shards: int | None = None) -> dict[str, dict]:
    """Train one model per ``series_key`` on scaled sequences.

    ``seqs`` has ``series_key``, ``seq_index``, ``features`` (scaled),
    ``label`` (scaled) and ``split``.  Stops a key after ``patience`` epochs
    without a lower validation loss and keeps its best weights.  Returns
    ``{key: {"params", "epochs_run", "val_loss"}}``.
    """
    shape = lstm.Shape(config.hidden)
    counts = {r[KEY_COL]: (r.train, r.validation) for r in seqs.groupBy(KEY_COL).agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "validation").alias("validation")).collect()}
    if not counts or all(t == 0 for t, _ in counts.values()):
        raise ValueError("no training sequences")
    if len(counts) > 1:
        return fit_each_key(seqs, config)
    biggest = max(t for t, _ in counts.values())
    # The number of shards follows from the data alone, so that any cluster trains the same model.
    n_shards = shards or -(-biggest // SHARD_ROWS)
    shard = F.pmod(F.xxhash64(F.col("seq_index"), F.lit(config.seed)), F.lit(n_shards)).cast("int")
    data = seqs.select(KEY_COL, "split", "features", "label", shard.alias("_shard"))
    # Range partitioning puts each (key, shard) in its own task; hashing would stack some together.
    data = data.repartitionByRange(n_shards * max(1, len(counts)), KEY_COL, "_shard").checkpoint(eager=True)
    train = data.where(F.col("split") == "train")
    val = data.where(F.col("split") == "validation")

    states = {}
    for i, key in enumerate(sorted(counts)):
        p = lstm.init_params(shape, config.seed)
        states[key] = _KeyState(p, lstm.AdamState.zeros(shape.count), p.copy())
    sc = spark.sparkContext
    for epoch in range(config.epochs):
        active = {k: s for k, s in states.items() if not s.done and counts[k][0] > 0}
        if not active:
            break
        bc = sc.broadcast({k: (s.params, s.adam.m, s.adam.v, s.adam.t) for k, s in active.items()})
        seed, batch, hidden = config.seed, config.batch, config.hidden

        def one_epoch(batches):
            shp = lstm.Shape(hidden)
            for (key, sh), pdf in _groups(batches):
                got = bc.value.get(key)
                if got is None:
                    continue
                params, m, v, t = got
                state = lstm.AdamState(m.copy(), v.copy(), int(t))
                x, y = _to_arrays(pdf)
                rng = np.random.default_rng([seed, epoch, sh])
                params, _ = lstm.train_epoch(shp, params.copy(), state, x, y, batch, rng)
                yield _sliced(key, sh, len(y), params, state)

        # Each partition already holds whole shards (range partitioned, checkpointed); mapping over
        # partitions avoids a shuffle that adaptive execution would merge into one task.
        averages = (train.mapInPandas(one_epoch, f"{KEY_COL} string, slice int, shard int, n long, t long, weights binary")
                    .groupBy(KEY_COL, "slice").applyInPandas(_average, f"{KEY_COL} string, slice int, t long, weights binary"))
        merged: dict[str, list] = {}
        for r in sorted(averages.collect(), key=lambda r: r.slice):
            merged.setdefault(r[KEY_COL], []).append(r)
        for key, parts in merged.items():
            s = states[key]
            s.params, m, v = np.split(np.frombuffer(b"".join(p.weights for p in parts), dtype=np.float64), 3)
            s.adam = lstm.AdamState(m, v, parts[0].t)
            s.epochs_run += 1
        bc.unpersist()
        losses = validation_loss(spark, val, {k: states[k].params for k in merged}, config.hidden)
        for key in merged:
            s = states[key]
            loss = losses.get(key, 0.0)
            s.history.append(loss)
            if loss < s.best_loss:
                s.best, s.best_loss, s.waited = s.params.copy(), loss, 0
            else:
                s.waited += 1
                if s.waited >= config.patience:
                    s.done = True
    data.unpersist()
    return {k: {"params": s.best, "epochs_run": s.epochs_run, "val_loss": s.best_loss} for k, s in states.items()}


def fit_each_key(seqs: DataFrame, config: TrainConfig) -> dict[str, dict]:
    """Train every key's model in one task with all its epochs; a key's series has at most one value a minute."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("seq_index")
        parts = [_to_arrays(rows[rows["split"] == split]) for split in ("train", "validation")]
        shape = lstm.Shape(config.hidden)
        if len(parts[0][1]):
            params, run, loss = lstm.fit_local(shape, *parts[0], *parts[1], config.epochs, config.batch, config.patience, config.seed)
        else:
            params, run, loss = lstm.init_params(shape, config.seed), 0, float("inf")
        return pd.DataFrame({KEY_COL: [rows[KEY_COL].iloc[0]], "params": [params.tobytes()], "epochs_run": [run], "val_loss": [loss]})

    keys = seqs.select(KEY_COL).distinct().count()
    # a few long series seldom share one of many partitions; empty ones cost next to nothing
    rows = (seqs.select(KEY_COL, "seq_index", "split", "features", "label").repartition(max(keys, SPREAD), KEY_COL)
            .groupBy(KEY_COL).applyInPandas(fit, f"{KEY_COL} string, params binary, epochs_run int, val_loss double").collect())
    return {r[KEY_COL]: {"params": np.frombuffer(r.params, dtype=np.float64), "epochs_run": r.epochs_run, "val_loss": r.val_loss}
            for r in rows}


def validation_loss(spark: SparkSession, val: DataFrame, params: dict[str, np.ndarray], hidden: int) -> dict[str, float]:
    """Mean squared error per key over the validation sequences."""
    bc = spark.sparkContext.broadcast(params)

    def sse(batches):
        for (key, _), pdf in _groups(batches):
            p = bc.value.get(key)
            if p is None:
                continue
            x, y = _to_arrays(pdf)
            total, n = lstm.mse(lstm.Shape(hidden), p, x, y)
            yield pd.DataFrame({KEY_COL: [key], "sse": [total], "n": [n]})

    rows = (val.mapInPandas(sse, f"{KEY_COL} string, sse double, n long")
            .groupBy(KEY_COL).agg(F.sum("sse").alias("sse"), F.sum("n").alias("n")).collect())
    bc.unpersist()
    return {r[KEY_COL]: (r.sse / r.n if r.n else 0.0) for r in rows}


def predict_windows(spark: SparkSession, df: DataFrame, models: dict[str, dict], hidden: int,
                    features_col: str = "window", out: str = "prediction") -> DataFrame:
    """Predict the next value of each raw (unscaled) window with its key's model.

    ``df`` has ``series_key`` and an array column of raw watts.  Each window
    is scaled by its key's min and max, fed through the network and
    unscaled; keys without a model, or windows that are null, give null.
    Weights are broadcast once; batches go through Arrow.
    """
    bc = spark.sparkContext.broadcast({k: (m["params"], m["min_w"], m["max_w"]) for k, m in models.items()})

    @F.pandas_udf("double")
    def predict_udf(keys: pd.Series, windows: pd.Series) -> pd.Series:
        shape = lstm.Shape(hidden)
        out = np.full(len(keys), np.nan)
        table = bc.value
        for key in pd.unique(keys):
            if key not in table:
                continue
            params, lo, hi = table[key]
            sel = np.flatnonzero((keys == key).to_numpy() & windows.notna().to_numpy())
            if not len(sel):
                continue
            x = np.stack(windows.iloc[sel].to_numpy()).astype(np.float64)
            span = hi - lo
            xs = np.zeros_like(x) if span == 0 else (x - lo) / span
            out[sel] = lstm.predict(shape, params, xs) * span + lo
        return pd.Series(out).where(~np.isnan(out), None)

    return df.withColumn(out, predict_udf(F.col(KEY_COL), F.col(features_col)))


def models_to_frame(spark: SparkSession, models: dict[str, dict], extra: dict[str, dict] | None = None) -> DataFrame:
    """A model table: one row per key with weights, scaler and training report."""
    rows = []
    for key, m in models.items():
        row = {KEY_COL: key, "params": [float(v) for v in m["params"]], "min_w": float(m["min_w"]),
               "max_w": float(m["max_w"]), "epochs_run": int(m["epochs_run"]), "val_loss": float(m["val_loss"])}
        row.update((extra or {}).get(key, {}))
        rows.append(row)
    schema = (f"{KEY_COL} string, params array<double>, min_w double, max_w double, epochs_run int, "
              "val_loss double")
    df = spark.createDataFrame([{k: r[k] for k in (KEY_COL, "params", "min_w", "max_w", "epochs_run", "val_loss")}
                                for r in rows], schema)
    return df


def frame_to_models(df: DataFrame) -> dict[str, dict]:
    return {r[KEY_COL]: {"params": np.asarray(r.params, dtype=np.float64), "min_w": r.min_w, "max_w": r.max_w,
                         "epochs_run": r.epochs_run, "val_loss": r.val_loss} for r in df.collect()}
