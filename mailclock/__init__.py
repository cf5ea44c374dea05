"""Compute the best email send time for each recipient from a log of sends, opens and clicks."""

from mailclock.settings import CampaignList, Rules, Schedule, Tenant

__all__ = ["CampaignList", "Rules", "Schedule", "Tenant"]
__version__ = "0.2.0"
