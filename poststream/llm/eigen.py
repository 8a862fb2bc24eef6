"""Leading eigenvectors of a symmetric positive matrix that is known only by its products.

The Jacobi-Davidson method for several pairs at once: the best pairs within a small search space
are taken, and what each lacks is solved for roughly and added to the space. Every product takes
a block of vectors, so a caller that computes products over a large table reads it once per step.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]
# Pairs followed beside the wanted ones, so that none of these is overlooked for a smaller one.
GUARDS = 4
INNER_STEPS = 4


def orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """The part of ``block`` that is new beside the orthonormal columns ``against``, made orthonormal."""
    lengths = np.linalg.norm(block, axis=0)
    block = block[:, lengths > 0] / lengths[lengths > 0]
    for _ in range(2):
        block = block - against @ (against.T @ block)
        left, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, sizes > 1e-10]
    return block


def minres(product: Product, shifts: np.ndarray, clear: Callable, right: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions of ``clear((A - shift) x) = right``, one column per shift, by ``steps`` steps of MINRES.

    ``clear`` projects onto the space in which the solutions are looked for.
    """
    norm = lambda x: np.sqrt(np.einsum("ij,ij->j", x, x))
    safe = lambda x: np.where(x > 0, x, 1)
    found = np.zeros_like(right)
    previous, beta = np.zeros_like(right), norm(right)
    v, eta = right / safe(beta), beta.copy()
    older, old = np.zeros_like(right), np.zeros_like(right)
    cosines, sines = [np.ones_like(beta)] * 2, [np.zeros_like(beta)] * 2
    beta = np.zeros_like(beta)
    for _ in range(steps):
        w = clear(product(v) - v * shifts)
        alpha = np.einsum("ij,ij->j", v, w)
        w = w - v * alpha - previous * beta
        following = norm(w)
        # The new column of the tridiagonal matrix, turned by the two rotations before and its own.
        top = sines[0] * beta
        middle = cosines[0] * cosines[1] * beta + sines[1] * alpha
        low = cosines[1] * alpha - sines[1] * cosines[0] * beta
        radius = safe(np.hypot(low, following))
        cosine, sine = low / radius, following / radius
        direction = (v - older * top - old * middle) / radius
        found = found + direction * (cosine * eta)
        eta = -sine * eta
        older, old = old, direction
        cosines, sines = [cosines[1], cosine], [sines[1], sine]
        previous, v, beta = v, w / safe(following), following
    return found


def leading(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    A pair is locked once its residual is down to the rounding of double precision; all are returned
    when the wanted ones are locked. With equal eigenvalues any basis of their space can result.
    """
    tolerance = size * np.finfo(np.float64).eps
    wanted = min(wanted, size)
    follow = min(size, wanted + GUARDS)
    room = min(size, 10 * follow)
    basis = orthonormal(np.random.default_rng(size).standard_normal((size, follow)), np.zeros((size, 0)))
    image = product(basis)
    while True:
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        lacking = image[:, :follow] - basis[:, :follow] * values[:follow]
        residuals = np.linalg.norm(lacking, axis=0)
        locked = residuals <= tolerance * values[0]
        if locked[:wanted].all() or basis.shape[1] == size:
            return values[:wanted], basis[:, :wanted]
        if basis.shape[1] + follow > room and room < size:
            basis, image = basis[:, : 3 * follow], image[:, : 3 * follow]
        near, open_ = basis[:, :follow], ~locked
        own = near[:, open_]

        def clear(block):
            """Without the locked pairs and, column by column, the pair that is corrected."""
            block = block - near[:, locked] @ (near[:, locked].T @ block)
            return block - own * np.einsum("ij,ij->j", own, block)

        steps = minres(product, values[:follow][open_], clear, clear(-lacking[:, open_]), INNER_STEPS)
        new = orthonormal(steps, basis)
        if not new.shape[1]:
            new = orthonormal(lacking, basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
