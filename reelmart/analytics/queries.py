"""Query entry points that run each analysis with default parameters on a catalog directory."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import (
    careers,
    collaboration,
    network,
    participation,
    ratings,
    seasons,
    specialization,
)
from reelmart.analytics.collaboration import GenreCollaborations
from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.tables import TableFolder, open_catalog
from reelmart.warehouse.views import CatalogViews


def participations_by_type(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Count participations per title type."""
    return participation.participations_by_type(CatalogViews(spark, catalog_dir))


def top_active_people(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the top 10 people by participations per title type."""
    return participation.top_active_people(CatalogViews(spark, catalog_dir))


def top_active_known_titles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the known-for series of the 10 most active people."""
    return participation.top_active_known_titles(CatalogViews(spark, catalog_dir))


def top_credited_by_type(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the top 10 people by credit count for movies and for TV series, across all years."""
    return participation.top_credited_by_type(open_catalog(spark, catalog_dir))


def runtime_leaders(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the top 20 people by total series runtime, with their longest series."""
    return participation.runtime_leaders(CatalogViews(spark, catalog_dir))


def known_title_leaders(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the top 20 people by known-for series count, with their participation counts."""
    return participation.known_title_leaders(CatalogViews(spark, catalog_dir))


def known_vs_actual_trend(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Compute the correlation between known-for series count and participation count."""
    return participation.known_vs_actual_trend(CatalogViews(spark, catalog_dir))


def role_totals(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the top 10 role categories by participation count."""
    return participation.role_totals(CatalogViews(spark, catalog_dir))


def role_genre_distribution(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Count participations by role category and genre."""
    return participation.role_genre_distribution(CatalogViews(spark, catalog_dir))


def role_share_by_genre(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return each genre's most common role category and its percentage of participations."""
    return participation.role_share_by_genre(CatalogViews(spark, catalog_dir))


def decade_activity(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Count participants and participations per decade."""
    return careers.decade_activity(CatalogViews(spark, catalog_dir))


def new_entrants_per_decade(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Count people by the decade in which their first series started."""
    return careers.new_entrants_per_decade(CatalogViews(spark, catalog_dir))


def career_peak(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the top 25 people by participations in a single decade."""
    return careers.career_peak(CatalogViews(spark, catalog_dir))


def career_distributions(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the distributions of career span and peak decade."""
    return careers.career_distributions(CatalogViews(spark, catalog_dir))


def career_summary(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the mean, median and maximum career span and the modal peak decade."""
    return careers.career_summary(CatalogViews(spark, catalog_dir))


def people_vs_series_by_year(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Count series and the distinct people credited on them by series start year."""
    return careers.people_vs_series_by_year(CatalogViews(spark, catalog_dir))


def intensity_by_entry_year(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Compute the average number of series per active year for each entry-year cohort."""
    return careers.intensity_by_entry_year(CatalogViews(spark, catalog_dir))


def person_title_genres(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the distinct (person, series, genre) combinations."""
    return specialization.person_title_genres(CatalogViews(spark, catalog_dir))


def top_people_by_genre(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the top 10 people by series count per genre."""
    return specialization.top_people_by_genre(CatalogViews(spark, catalog_dir))


def genre_diversity(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the top 20 people by distinct genre count."""
    return specialization.genre_diversity(CatalogViews(spark, catalog_dir))


def genre_concentration(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Compute each person's Herfindahl index over genres."""
    return specialization.genre_concentration(CatalogViews(spark, catalog_dir))


def concentration_vs_activity(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Compute the correlation between genre concentration and activity level."""
    return specialization.concentration_vs_activity(CatalogViews(spark, catalog_dir))


def genre_specialization(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the 10 most active specialists and the 10 most active generalists."""
    return specialization.genre_specialization(CatalogViews(spark, catalog_dir))


def participation_intensity(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return each person's series count, genre count and series per genre."""
    return specialization.participation_intensity(CatalogViews(spark, catalog_dir))


def strongest_collaborations(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the top 30 pairs of people by number of shared series."""
    return collaboration.strongest_collaborations(CatalogViews(spark, catalog_dir))


def high_impact_collaborations(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return pairs whose shared episodes total at least 100,000 votes."""
    return collaboration.high_impact_collaborations(CatalogViews(spark, catalog_dir))


def collab_pairs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the number of shared series for every genre and pair."""
    return GenreCollaborations(CatalogViews(spark, catalog_dir)).pairs()


def collab_top_by_genre(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the top 5 pairs per genre by number of shared series."""
    return GenreCollaborations(CatalogViews(spark, catalog_dir)).strongest()


def collab_genre_stats(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the pair count and the mean, median and maximum pair strength per genre."""
    return GenreCollaborations(CatalogViews(spark, catalog_dir)).statistics()


def collab_histogram(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return a 30-bin histogram of pair strength."""
    return GenreCollaborations(CatalogViews(spark, catalog_dir)).histogram()


def collab_boxplot(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the five-number summary of pair strength for the top 8 genres by pair count."""
    return GenreCollaborations(CatalogViews(spark, catalog_dir)).boxplot()


def collab_network_edges(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the labelled edges for the network and bar charts."""
    return GenreCollaborations(CatalogViews(spark, catalog_dir)).chart_edges()


def collab_run_summary(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the genre, pair, collaboration and participant counts."""
    return GenreCollaborations(CatalogViews(spark, catalog_dir)).summary()


def prolific_collaborators(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return each person's total collaboration strength across all partners and genres."""
    return GenreCollaborations(CatalogViews(spark, catalog_dir)).people()


def cross_genre_pairs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return pairs that collaborate in more than one genre."""
    return GenreCollaborations(CatalogViews(spark, catalog_dir)).across_genres()


def collaboration_clusters(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find connected components of people linked by repeated collaborations."""
    return network.collaboration_clusters(CatalogViews(spark, catalog_dir))


def collaboration_influence(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Compute each person's PageRank in the collaboration network."""
    return network.collaboration_influence(CatalogViews(spark, catalog_dir))


def collaboration_communities(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Detect communities in each genre's collaboration network."""
    return network.collaboration_communities(CatalogViews(spark, catalog_dir))


def season_rating_trend(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the mean rating by season number, up to season 20, with its linear trend."""
    return seasons.season_rating_trend(CatalogViews(spark, catalog_dir))


def top_voted_series(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the top 10 series by total episode votes."""
    return seasons.top_voted_series(CatalogViews(spark, catalog_dir))


def top_series_season_curves(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return per-season ratings for the top 50 series by votes."""
    return seasons.top_series_season_curves(CatalogViews(spark, catalog_dir))


def largest_season_drop(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the largest season-over-season rating drop for each series."""
    return seasons.largest_season_drop(CatalogViews(spark, catalog_dir))


def genre_decade_dominance(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the dominant genres per decade, with their ratings."""
    return seasons.genre_decade_dominance(CatalogViews(spark, catalog_dir))


def consistency_by_longevity(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Summarize ratings and their variability by number of seasons per series."""
    return seasons.consistency_by_longevity(CatalogViews(spark, catalog_dir))


def engagement_by_year(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Aggregate votes and ratings by release year."""
    return seasons.engagement_by_year(CatalogViews(spark, catalog_dir))


def season_length_impact(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Summarize ratings and their variability by number of episodes per season."""
    return seasons.season_length_impact(CatalogViews(spark, catalog_dir))


def weighted_genre_totals(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Allocate votes, episodes and runtime to genres without double-counting series."""
    return seasons.weighted_genre_totals(CatalogViews(spark, catalog_dir))


def genre_year_heatmap(
    spark: SparkSession, catalog_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Return the mean season rating by year and genre and write its pivot to ``genre_year_matrix``.

    If there are too many genres to pivot into columns, warn and skip the write.
    """
    heatmap = seasons.genre_year_heatmap(CatalogViews(spark, catalog_dir))
    gold = TableFolder(spark, gold_dir or new_scratch_path(spark, "gold"))
    try:
        gold.write("genre_year_matrix", seasons.genre_year_matrix(heatmap))
    except seasons.TooManyColumnsError as error:
        warnings.warn(f"The matrix was not stored: {error}", stacklevel=2)
    return heatmap


def season_rating_model(
    spark: SparkSession, catalog_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear model, and return each rated season with its predicted rating."""
    gold = TableFolder(spark, gold_dir or new_scratch_path(spark, "gold"))
    return seasons.season_rating_model(CatalogViews(spark, catalog_dir), gold)


def series_rating_measures(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the rating, corrected votes and episode count per series."""
    return ratings.series_rating_measures(CatalogViews(spark, catalog_dir))


def rating_by_genre(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the rating, corrected votes and production volume per genre."""
    return ratings.rating_by_genre(CatalogViews(spark, catalog_dir))


def genre_vote_share(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Compute each genre's vote share by release year."""
    return ratings.genre_vote_share(CatalogViews(spark, catalog_dir))


def top_rated_people(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the top 10 people by rating per profession, requiring at least 100,000 votes each."""
    return ratings.top_rated_people(CatalogViews(spark, catalog_dir))


def episode_fatigue(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return ratings by episode number for episodes with high vote counts."""
    return ratings.episode_fatigue(CatalogViews(spark, catalog_dir))


def series_decline_point(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find the episode from which each series' rating never returns to its peak."""
    return ratings.series_decline_point(CatalogViews(spark, catalog_dir))


def episodes_vs_rating(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Compute the correlation between a series' episode count and its rating."""
    return ratings.episodes_vs_rating(CatalogViews(spark, catalog_dir))


def approx_reach_by_genre_year(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return approximate distinct counts of people and episodes by genre and release year."""
    return ratings.approx_reach_by_genre_year(CatalogViews(spark, catalog_dir))


def approx_vote_quantiles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return approximate quartiles and upper-tail quantiles of episode votes per genre."""
    return ratings.approx_vote_quantiles(CatalogViews(spark, catalog_dir))
