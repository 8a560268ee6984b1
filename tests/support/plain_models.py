"""In-memory reference implementations of standard statistical methods, independent of the library code."""

import numpy as np
import pandas as pd


def auc(actual, score):
    actual = np.asarray(actual, bool)
    ranks = pd.Series(np.asarray(score, float)).rank().to_numpy()
    n_pos, n_neg = actual.sum(), (~actual).sum()
    return (
        (ranks[actual].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
        if n_pos and n_neg
        else np.nan
    )


def kappa(actual, predicted):
    actual = np.asarray(actual, bool)
    predicted = np.asarray(predicted, bool)
    p_chance = actual.mean() * predicted.mean() + (1 - actual.mean()) * (
        1 - predicted.mean()
    )
    return (
        ((actual == predicted).mean() - p_chance) / (1 - p_chance)
        if p_chance < 1
        else 0.0
    )


def bayes_probability(train_df, test_df, features, label, positive, negative):
    weights = {}
    for class_name in (positive, negative):
        class_df = train_df[train_df[label] == class_name]
        weights[class_name] = np.full(len(test_df), float(len(class_df)))
        for feature in features:
            smoothed = (
                class_df[feature]
                .value_counts()
                .reindex(train_df[feature].dropna().unique(), fill_value=0)
                + 1
            )
            weights[class_name] *= (
                test_df[feature].map(smoothed / smoothed.sum()).fillna(1.0).to_numpy()
            )
    return weights[positive] / (weights[positive] + weights[negative])


def add_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def least_squares(x, y):
    """Return the OLS coefficients (intercept first), standard errors, residuals and leverages."""
    q, r = np.linalg.qr(add_intercept(x))
    y = np.asarray(y, float)
    residuals = y - q @ (q.T @ y)
    std_errors = np.linalg.norm(np.linalg.inv(r), axis=1) * np.sqrt(
        residuals @ residuals / (len(y) - len(r))
    )
    return np.linalg.solve(r, q.T @ y), std_errors, residuals, np.square(q).sum(axis=1)


def r_squared(y, residuals):
    return 1 - np.square(residuals).sum() / np.square(y - np.mean(y)).sum()


def stepwise(df, terms, label):
    def aic(selected_terms):
        residuals = least_squares(df[selected_terms].to_numpy(), df[label])[2]
        return len(df) * np.log(np.square(residuals).mean()) + 2 * (
            len(selected_terms) + 1
        )

    current = list(terms)
    while True:
        best = min(
            (
                [term for term in terms if (term in current) ^ (term == toggled)]
                for toggled in terms
            ),
            key=aic,
        )
        if aic(best) >= aic(current):
            return current, aic(current)
        current = best


def elastic_net_kkt_violation(
    x, y, intercept, coefficients, alpha, penalty, standardize=True
):
    """Return the maximum KKT violation of an elastic-net fit, on the standardised scale."""
    x, y, coefficients = (np.asarray(values, float) for values in (x, y, coefficients))
    residuals = y - intercept - x @ coefficients
    sd = x.std(axis=0)
    weight = sd if standardize else np.ones_like(sd)
    neg_grad = (x - x.mean(axis=0)).T @ residuals / len(y) - penalty * (
        1 - alpha
    ) * weight**2 * coefficients / y.std()
    l1 = penalty * alpha * weight
    violations = np.where(
        coefficients == 0,
        np.maximum(np.abs(neg_grad) - l1, 0),
        np.abs(neg_grad - l1 * np.sign(coefficients)),
    )
    return max((violations[sd > 0] / sd[sd > 0]).max(), abs(residuals.mean()))


def components(x):
    """Compute the eigenvalues and sign-normalised loadings of the correlation matrix using SVD."""
    _, singular_values, vt = np.linalg.svd(
        (x - x.mean(axis=0)) / x.std(axis=0), full_matrices=False
    )
    return singular_values**2 / len(x), vt.T * np.sign(vt[:, 0])


def predict_pcr(x, y, x_new, n_components):
    non_constant = x.min(axis=0) < x.max(axis=0)
    x, x_new = x[:, non_constant], x_new[:, non_constant]
    eigenvalues, loadings = components(x)
    train_scores, new_scores = (
        (rows - x.mean(axis=0))
        / x.std(axis=0)
        @ loadings[:, eigenvalues > 1e-10][:, :n_components]
        for rows in (x, x_new)
    )
    return (
        add_intercept(new_scores) @ np.linalg.lstsq(add_intercept(train_scores), y)[0]
    )


def ridge_logistic(x, y, penalty):
    """Fit ridge logistic regression using Newton's method.

    Return the standardised coefficients (intercept first) and a function that predicts probabilities.
    """
    mean = x.mean(axis=0)
    sd = np.where(x.std(axis=0) > 0, x.std(axis=0), np.inf)
    design = add_intercept((x - mean) / sd)
    ridge = np.diag([0.0] + [penalty] * x.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ beta))
        beta -= np.linalg.solve(
            (design.T * (p * (1 - p))) @ design / len(y) + ridge,
            design.T @ (p - y) / len(y) + ridge @ beta,
        )
    return beta, lambda rows: 1 / (
        1 + np.exp(-add_intercept((rows - mean) / sd) @ beta)
    )


def neighbor_votes(x_train, labels, queries, k):
    """Return each query's k-th nearest distance, neighbor count (including ties) and fraction of positive neighbors."""
    votes = []
    for query in queries:
        distances = np.sqrt(np.square(x_train - query).sum(axis=1))
        kth = np.sort(distances)[min(k, len(x_train)) - 1]
        votes.append(
            (
                kth,
                (distances <= kth + 1e-9).sum(),
                labels[distances <= kth + 1e-9].mean(),
            )
        )
    return pd.DataFrame(votes, columns=["kth_distance", "n_neighbors", "score"])
