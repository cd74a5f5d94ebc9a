"""Training labels from many weak voters, and linear classifiers on such labels."""

from __future__ import annotations

import numpy as np

#: Votes: 1 and 0 for the two labels, -1 for no opinion.
ABSTAIN = -1
#: Correlation, given the label, above which two voters are taken to repeat each other.
TIED = 0.25


#: Rows that are worked on at once as a full matrix.
ROWS_AT_ONCE = 512


def label_model(votes: np.ndarray, start: np.ndarray, given: float = 0.5, rounds: int = 25,
                counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 for each row of ``votes``, and each voter's accuracy.

    Expectation-maximisation of a generative model: a hidden label makes each
    voter say 1, 0 or nothing with probabilities of its own.  Voters that agree
    beyond what the label explains share their weight, so that ten copies of
    one rule count as one.  ``start`` is a first guess of the probabilities; where
    it comes from labels that are right with probability ``given``, it keeps its
    say beside the voters.  A row stands for as many texts as ``counts`` says.

    Most voters say nothing about most texts, so only what they say is held.
    """
    counts = np.ones(len(votes)) if counts is None else counts.astype(np.float64)
    voters = votes.shape[1]
    said = [np.nonzero(votes == value) for value in (1, 0)]
    belief = np.clip(start.astype(np.float64), 0.01, 0.99)
    weight = np.ones(voters)
    known = np.log(given / (1 - given)) * (2 * start - 1)

    def per_voter(share: np.ndarray) -> np.ndarray:
        """How many texts, weighted by ``share``, each voter calls 1 and 0."""
        return np.stack([np.bincount(voter, weights=share[row], minlength=voters) for row, voter in said])

    for step in range(rounds):
        like = []
        for share in (belief * counts, (1 - belief) * counts):
            called = per_voter(share)
            like.append((np.vstack([called, share.sum() - called.sum(0)]) + 0.5) / (share.sum() + 1.5))
        odds = np.log(like[0]) - np.log(like[1])
        if step == 2:
            together = np.zeros((voters, voters))
            for i in range(0, len(votes), ROWS_AT_ONCE):
                rows = slice(i, i + ROWS_AT_ONCE)
                rest = (votes[rows] == 1) - np.outer(belief[rows], like[0][0] - like[1][0]) - like[1][0]
                rest = (rest * np.sqrt(counts[rows])[:, None]).astype(np.float32)
                together += rest.T @ rest
            norm = np.sqrt(np.diag(together)) + 1e-9
            tied = np.abs(together / np.outer(norm, norm))
            weight = 1 / np.maximum(1, np.where(tied > TIED, tied, 0).sum(1))
        prior = np.clip((belief @ counts) / max(1, counts.sum()), 0.01, 0.99)
        total = np.log(prior / (1 - prior)) + known + (odds[2] * weight).sum()
        for (row, voter), value in zip(said, (0, 1)):
            total += np.bincount(row, weights=((odds[value] - odds[2]) * weight)[voter], minlength=len(votes))
        belief = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    right = per_voter(belief * counts)[0] + per_voter((1 - belief) * counts)[1]
    return belief, right / np.maximum(1, per_voter(counts).sum(0))


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of a logistic regression on soft labels by Newton's method; the last one is the intercept."""
    penalty = np.full(features.shape[1] + 1, ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(len(penalty))
    for _ in range(rounds):
        slope, curve = -penalty * weights, np.diag(penalty)
        for i in range(0, len(features), ROWS_AT_ONCE):
            rows = features[i:i + ROWS_AT_ONCE]
            x = np.hstack([rows, np.ones((len(rows), 1))], dtype=np.float32, casting="unsafe")
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope += x.T @ (target[i:i + ROWS_AT_ONCE] - p)
            curve += x.T @ (x * np.maximum(p * (1 - p), 1e-4).astype(np.float32)[:, None])
        change = np.linalg.solve(curve, slope)
        weights += change * min(1.0, 10 / (np.abs(change).max() + 1e-9))
        if np.abs(change).max() < 1e-4:
            break
    return weights
